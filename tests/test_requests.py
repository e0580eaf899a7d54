"""Validation of request bodies: what is not one JSON object with a list of lists is set aside."""

from __future__ import annotations

import pytest

from keelson.sources.requests import with_validation

ROW = "[" + ", ".join(["1.5"] * 20) + "]"


# The bodies are made up, most of them broken on purpose.
@pytest.mark.parametrize("body, reason", [
    ('{"instances": [%s]}' % ROW, None),
    ('{"instances": [%s]}}' % ROW, "unparsable"),
    ('{"instances": [%s]} more' % ROW, "unparsable"),
    ("{'instances': [%s]}" % ROW, "unparsable"),
    ('{"instances": "[%s]"}' % ROW, "not_two_dimensional"),
    ('{"instances": []}', "empty"),
    (None, "unparsable"),
])
def test_reason(spark, body, reason):
    row = with_validation(spark.createDataFrame([(body,)], "body string")).first()
    assert row["reason"] == reason
    assert (row["instances"] is not None) == (reason is None)
