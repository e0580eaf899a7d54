"""Decoding logged scoring request bodies into feature vectors.

A body is valid when it is a JSON object whose ``instances`` is a non-empty list of
lists of exactly ``width`` JSON numbers. Validation runs on the JVM with the JSON
functions: ``instances`` is first read as raw JSON text per element, so shape, width
and number checks see exactly what was sent. Invalid bodies go to a quarantine
table with the first failed check as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 20

REASONS = ("unparsable", "not_two_dimensional", "empty", "wrong_width", "non_number")


def with_validation(req: DataFrame, body: str = "body", width: int = WIDTH) -> DataFrame:
    """Adds ``reason`` (NULL when valid) and ``instances`` (array<array<double>>, valid rows only).

    Each parse runs once and is kept as a column: the body (for validity and for the
    raw ``instances`` text), the instances text as raw elements and as numbers.
    """
    b = F.col(body)
    parsed = req.withColumn("_keys", F.json_object_keys(b)).withColumn("_body", F.try_parse_json(b)).withColumn(
        "_values", F.json_array_length(F.concat(F.lit("["), b, F.lit("]")))
    )
    step1 = parsed.withColumn(
        "_inst", F.from_json(b, "struct<instances:string>")["instances"]
    )
    step2 = step1.withColumn("_rows", F.from_json("_inst", "array<string>")).withColumn(
        "_vals", F.from_json("_inst", "array<array<double>>")
    )
    step3 = step2.withColumn("_lens", F.transform("_rows", lambda e: F.json_array_length(e)))
    inst = F.col("_inst")
    all_lists = F.forall("_lens", lambda n: n.isNotNull())
    widths_ok = F.forall("_lens", lambda n: n == F.lit(width))
    numbers_ok = F.forall("_vals", lambda r: F.forall(r, lambda x: x.isNotNull())) & ~F.coalesce(
        inst.contains('"'), F.lit(False)
    )
    # The plain JSON functions accept single quotes and text after the object; these checks don't.
    one_value = F.col("_keys").isNotNull() & F.col("_body").isNotNull() & (F.coalesce("_values", F.lit(0)) == 1)
    is_list = F.try_variant_get("_body", "$.instances", "array<variant>").isNotNull()
    reason = (
        F.when(~one_value, F.lit("unparsable"))
        .when(~is_list | inst.isNull() | F.col("_rows").isNull(), F.lit("not_two_dimensional"))
        .when(F.size("_rows") == 0, F.lit("empty"))
        .when(~F.coalesce(all_lists, F.lit(False)), F.lit("not_two_dimensional"))
        .when(~F.coalesce(widths_ok, F.lit(False)), F.lit("wrong_width"))
        .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("non_number"))
    )
    return step3.withColumn("reason", reason).withColumn(
        "instances", F.when(F.col("reason").isNull(), F.col("_vals"))
    ).drop("_keys", "_body", "_values", "_inst", "_rows", "_vals", "_lens")


def instances(validated: DataFrame, keep=("request_id", "model")) -> DataFrame:
    """One row per instance of every valid body: ``position`` and ``values``.

    ``instances`` is NULL for invalid bodies, so exploding it drops them without a
    filter; a filter on ``reason`` would be pushed below the parse and repeat it.
    """
    return validated.select(*keep, F.posexplode("instances").alias("position", "values")).withColumn(
        "position", F.col("position").cast("int")
    )


def rows_where(df: DataFrame, cond, cols) -> DataFrame:
    """Rows of ``df`` meeting ``cond``, as a generator rather than a filter, so that the
    expressions ``cond`` depends on are evaluated once."""
    picked = F.explode(F.when(cond, F.array(F.struct(*cols)))).alias("_r")
    return df.select(picked).select("_r.*")


def quarantine(validated: DataFrame, keep=("request_id", "model", "ts")) -> DataFrame:
    return rows_where(validated, F.col("reason").isNotNull(), [*keep, "reason"])
