"""Token files: Parquet tables of token ids from which single documents can be read.

Documents lie in ascending order of id. Token lists are dictionary-encoded, which packs an
id into as many bits as the vocabulary needs; ids, offsets and lengths are delta-encoded.
Row groups and pages are small, and the page index says which ids a page holds, so a reader
can fetch the tokens of a few documents, or lengths alone, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import bounded_batches, fresh_folder, gather_small, read_table, staged
from keelson.llm.wordpieces import kept_encoder, tokenizer_file

END_ID = 2
#: Offsets of so many runs are broadcast (some 50 bytes each); those of more are joined by a shuffle.
MAX_RUNS = 200_000
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every text of ``docs`` (doc_id, text) and writes (doc_id, part, start, n_tokens, tokens).

    Each document ends with ``end_id``; a null or empty text has that alone. ``part`` numbers
    runs of documents in order, ``start`` is the number of ids before it in its run. Null ids come first; rows with one id stay together.
    An empty table gives files without rows.
    """
    bounded_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start, end = kept_encoder(tokenizer), 0, np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        for batch in batches:
            ids = [words.encode(text) + end for text in batch["text"].to_pylist()]
            n = np.array([len(x) // 4 for x in ids], "i8")
            ends = np.cumsum(n)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part, "i4")), pa.array(start + ends - n), pa.array(n), tokens],
                ["doc_id", "part", "start", "n_tokens", "tokens"])
            start += int(n.sum())

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = rows.mapInArrow(encode, f"doc_id {key}, part int, start long, n_tokens long, tokens array<int>")
    encoded.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens), with ``start`` counted from the first document on.

    A filter on doc_id reads the pages that hold those ids; a query without ``tokens`` reads none.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
            .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    runs = gather_small(staged(runs, "token-run-offsets"), MAX_RUNS)
    return rows.join(runs, "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def digest_tokens(rows: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the checksum of each token list as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, ends = np.asarray(lists.values).astype("<u4"), np.asarray(lists.offsets)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(ends).astype("i8")), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    bounded_batches(rows.sparkSession)
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "start", "tokens").mapInArrow(digest, f"doc_id {key}, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the documents as token files, reads them back, and gives each one's place, length and checksum."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_file())
    return digest_tokens(read_token_files(spark, path))
