"""The corpus pipeline: from raw documents to training tokens.

Each stage takes the documents that the one before it kept and returns those it keeps, with
the same columns; the last returns their tokens. ``run`` applies all stages, and writes each
result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm.chunk_encoding import encode_documents
from keelson.llm.decontaminate import drop_leaks
from keelson.llm.exact_dedup import deduplicate
from keelson.llm.similar_sets import similar_documents
from keelson.llm.tables import gather_small, read_table, staged
from keelson.llm.toxicity import drop_toxic
from keelson.llm.wordpieces import tokenizer_file

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
BROADCAST_ROWS = 4_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows with a null id stay."""
    dropped = gather_small(staged(dropped.select("doc_id"), "dropped-documents"), BROADCAST_ROWS)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are probably toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return _without(docs, deduplicate(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group linked by near-equal texts."""
    return _without(docs, similar_documents(docs, SHINGLE_WORDS, SIMILAR_PERCENT).filter("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain test items of the benchmark."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document that is left."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of ``folder``; gives (doc_id, tokens)."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
