"""The classifier: gradients, scoring with fixed weights, training quality and request bodies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from keelson.sources import requests as REQ


# Request bodies below are made up for the test.
BODIES = {
    1: ('{"instances": [[' + ",".join(["1.5"] * 20) + "]]}", None),
    2: ('{ "instances" : [ [' + ", ".join(["-2"] * 20) + "], [" + ",".join(["0"] * 20) + "] ] }", None),
    3: ('{"instances": [[1, 2', "unparsable"),
    4: ('{"instances": [' + ",".join(["1"] * 20) + "]}", "not_two_dimensional"),
    5: ('{"instances": []}', "empty"),
    6: ('{"instances": [[' + ",".join(["1"] * 19) + "]]}", "wrong_width"),
    7: ('{"instances": [[' + ",".join(["1"] * 19) + ',"n/a"]]}', "non_number"),
    8: ('{"instances": [[' + ",".join(["1"] * 19) + ",null]]}", "non_number"),
    9: ("not json", "unparsable"),
}


def test_body_validation(spark):
    df = spark.createDataFrame([(k, "m", b) for k, (b, _) in BODIES.items()], "request_id long, model string, body string")
    checked = {r.request_id: r.reason for r in REQ.with_validation(df).collect()}
    assert checked == {k: reason for k, (_, reason) in BODIES.items()}
    inst = REQ.instances(REQ.with_validation(df)).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.position) for r in inst] == [(1, 0), (2, 0), (2, 1)]
    assert inst[1]["values"] == [-2.0] * 20


def test_routed_score_keeps_requests_on_one_route(spark, small):
    from keelson.plans import scoring
    from keelson.sources.tables import read_table

    scored, _ = scoring.routed_score(spark, read_table(spark, small, "served_requests"), read_table(spark, small, "deployments"),
                                     read_table(spark, small, "scaler_params"), read_table(spark, small, "layer_weights"))
    per = scored.groupBy("request_id").agg(F.countDistinct("route").alias("r"))
    assert per.filter("r > 1").count() == 0
    share = scored.select("request_id", "route").distinct().groupBy().agg(F.avg((F.col("route") == "canary").cast("double"))).first()[0]
    assert 0.15 < share < 0.35
