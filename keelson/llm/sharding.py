"""Sharding by rendezvous hashing: every record key scores every shard, the best score wins.

A record's shard depends on its key and the weights alone. One more shard can only win
records for itself, so growing the set moves the new shard's share and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, staged, whole_text

SHARDS = 24
#: Slots are numbered within this many slices of each shard, so no shard is sorted in one task.
SLICES = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that wins ``key``; each wins in proportion to its weight.

    A shard's score is -weight / ln(u), where u in (0, 1) is a hash of key and shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(shard: int) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.lit(float(weights[shard])) / F.ln(u)).alias("score"), F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.greatest(*[score(i) for i in range(len(weights))])["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Adds ``slot``: the row's place within its shard, from 0 without gaps.

    Rows are numbered within slices of a shard; a slice starts where the ones before it
    end. ``rows`` is read twice and should be staged.
    """
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), F.col(key)), F.lit(SLICES)).cast("int"))
    before = Window.partitionBy(shard).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "slice").agg(F.count("*").alias("n"))
              .select(shard, "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy(shard, "slice").orderBy(key)) - 1
    return (rows.withColumn("place", place).join(starts, [shard, "slice"])
            .withColumn("slot", (F.col("start") + F.col("place")).cast("long")).drop("slice", "place", "start"))


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, new_weight: float = 1.0) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has none.
    ``grown_shard`` is the shard with one more of ``new_weight``. ``law`` is ``key``: the id
    decides, so rows with one id, or all with a null id, share a shard. An empty table gives
    no rows; other columns are ignored.
    """
    text = whole_text()
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"))
    return with_slots(staged(rows, "shards")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Writes ``docs`` under ``path``, one folder ``shard=N`` for each shard.

    A column named ``shard`` in ``docs`` is replaced.
    """
    docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).write.partitionBy("shard").parquet(path)


def run_assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 24 shards of equal weight, and its shard among 25."""
    return assign_shards(read_table(spark, folder, "documents"))
