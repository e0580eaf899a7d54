"""Benchmark decontamination: which documents contain test items, whole or nearly whole.

A test item is short and the document around it may be very long, so the similarity of
the two sets is tiny and says little. What counts is containment: the share of the item's
five-word shingles that the document has. Items are put into partitions by size. An item's
MinHash signature holds, for each of its partition's hash functions, the shingle that
hashes lowest. Each of these is a random draw from the item's shingles, so a document that
contains at least 0.8 of them misses all draws with a chance of 0.2 to the number of
functions at most. Documents that have any of these shingles are candidates; their exact
containment decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import gather_small, read_table, staged, whole_text

WORDS = 5
CONTAINMENT = 0.8
#: (largest number of shingles, hash functions) of each size partition. The least have all
#: their shingles in the signature; the others are missed with a chance of 0.2^12 or 0.2^16.
PARTITIONS = ((12, None), (64, 12), (None, 16))
#: Signatures and item shingles are broadcast up to so many rows (24 bytes each), else shuffled.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and combining marks."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(rows: DataFrame, key: str, words: int = WORDS) -> DataFrame:
    """(key, shingle): a 64-bit hash for each run of ``words`` words of ``text``, repeats included."""
    last = F.size("words") - words
    split = rows.select(key, words_of(whole_text()).alias("words")).filter(last >= 0)
    return (split.select(key, "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select(key, F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(words)]).alias("shingle")))


def signatures(items: DataFrame) -> DataFrame:
    """(item_id, shingle): the MinHash signature of each item, from distinct (item_id, shingle, size)."""
    parts, low = [], 0
    for high, functions in PARTITIONS:
        part = items.filter((F.col("size") > low) & (F.lit(True) if high is None else F.col("size") <= high))
        if functions is None:
            parts.append(part.select("item_id", "shingle"))
        else:
            least = part.groupBy("item_id").agg(*[
                F.min_by("shingle", F.xxhash64("shingle", F.lit(i))).alias(f"m{i}") for i in range(functions)])
            parts.append(least.select("item_id", F.explode(
                F.array_distinct(F.array(*[f"m{i}" for i in range(functions)]))).alias("shingle")))
        low = high
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for each document that has ``containment`` or more of an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; both are matched whole,
    regardless of case and punctuation. Items and documents of fewer than five words, and
    null or empty texts, match nothing. Rows repeated under one id count as one text. Rows
    with a null id can't be named and match nothing. Empty tables give no rows.
    """
    items = shingles(benchmark.filter("item_id IS NOT NULL"), "item_id").distinct()
    sizes = items.groupBy("item_id").agg(F.count("*").alias("size"))
    items = staged(items.join(sizes, "item_id"), "item-shingles")
    index = gather_small(staged(signatures(items), "item-signatures"), BROADCAST_ROWS)
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    found = staged(shingles(docs, "doc_id").join(index, "shingle").select("doc_id", "item_id").distinct(), "leak-candidates")
    named = gather_small(found.select("doc_id").distinct(), BROADCAST_ROWS)
    shared = (shingles(docs.join(named, "doc_id", "left_semi"), "doc_id")
              .join(gather_small(items, BROADCAST_ROWS), "shingle").distinct()
              .groupBy("doc_id", "item_id", "size").agg(F.count("*").alias("hits"))
              .withColumn("containment", F.col("hits") / F.col("size"))
              .filter(F.col("containment") >= containment))
    return shared.join(found, ["doc_id", "item_id"], "left_semi").select("doc_id", "item_id", "containment")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain a test item; all columns and null ids stay."""
    leaks = staged(find_leaks(docs, benchmark, containment).select("doc_id").distinct(), "leaks")
    return docs.join(gather_small(leaks, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a test item of the benchmark table, with the share contained."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
