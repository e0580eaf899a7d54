"""Shared steps of the text jobs: reading tables, cutting lineage, ASCII lower-casing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import fresh_folder, read_table

__all__ = ["ascii_lower", "bounded_batches", "fresh_folder", "gather_small", "read_table", "staged", "whole_text"]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else. ``lower`` does that, and faster, for texts of
    ASCII alone, whose length in characters and in bytes agree."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def gather_small(side: DataFrame, limit: int) -> DataFrame:
    """``side`` marked for broadcast if it has ``limit`` rows at most; else unchanged, so
    that the join shuffles. ``side`` should be staged, since its rows are counted."""
    return F.broadcast(side) if side.limit(limit + 1).count() <= limit else side


def bounded_batches(spark: SparkSession, size: str = "8m") -> None:
    """Lets Python workers get texts in batches of ``size`` bytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
