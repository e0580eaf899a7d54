"""Spark jobs for training, scoring, monitoring and releasing tabular classifiers."""

from __future__ import annotations

import sys


def _ship_by_value() -> None:
    """Functions of this package used in Python UDFs travel with the task, so executors
    need no installed copy of the package."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
