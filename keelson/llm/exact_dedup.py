"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed size. Distinct blocks are sorted and numbered, so
equal blocks, and only those, get one integer name. Then neighbouring names are paired and
the distinct pairs numbered the same way, until one name is left for each text. Two texts
get the same last name exactly if they are equal: names come from comparing contents, so
no hash collision can join two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import ascii_lower, read_table, staged, whole_text

BLOCK_CHARS = 32_768
#: Names are numbered within 2^20 buckets of 2^40 names each, so that no global sort is needed.
BUCKET_BITS = 20


def _numbered(keys: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``name``: a different integer for each row of ``keys``, which are distinct."""
    bucket = F.shiftrightunsigned(F.xxhash64(*order), 64 - BUCKET_BITS)
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(*order))
    return (keys.withColumn("bucket", bucket)
            .withColumn("name", F.shiftleft("bucket", 60 - BUCKET_BITS) + rank).drop("bucket"))


def _blocks(text: Column, block_chars: int) -> Column:
    return F.when(F.length(text) <= block_chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))


def _name_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """(doc_id, text_sha256, blocks, pos, name) for every block of every text.

    Blocks are sorted by a 64-bit key and, where two blocks share it, by their contents.
    The least and greatest content of each key show whether that happens, so each block
    is shuffled once, after equal ones have been merged where they are read.
    """
    rows = (docs.withColumn("blocks", _blocks(F.col("text"), block_chars))
            .select("doc_id", "text_sha256", F.size("blocks").alias("blocks"), F.posexplode("blocks").alias("pos", "block"))
            .withColumn("key", F.xxhash64("block")))
    keys = staged(rows.groupBy("key").agg((F.min("block") != F.max("block")).alias("shared")), "block-keys")
    names = _numbered(keys.filter(~F.col("shared")).select("key"), ["key"])
    named = rows.drop("block").join(names, "key").drop("key")
    shared = keys.filter("shared").select("key")
    if shared.isEmpty():
        return named
    clashing = rows.join(shared, "key")
    names = _numbered(clashing.select("key", "block").distinct(), ["key", "block"])
    names = names.withColumn("name", -F.col("name"))
    return named.unionByName(clashing.join(names, ["key", "block"]).drop("key", "block"))


def text_identities(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, text_sha256, level, name): equal texts share level and name, others don't.

    ``docs`` has ``doc_id`` and ``text``. Texts are compared as given. A row repeated with
    the same id and text gives one row; a null id is kept as such.
    """
    docs = docs.select("doc_id", "text", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))
    rows = staged(_name_blocks(docs, block_chars), "block-names")
    done = [rows.filter("blocks = 1").select("doc_id", "text_sha256", F.lit(0).alias("level"), "name").distinct()]
    rows = rows.filter("blocks > 1")
    level = 0
    while not rows.isEmpty():
        level += 1
        even = F.col("pos") % 2 == 0
        pairs = (rows.groupBy("doc_id", "text_sha256", ((F.col("blocks") + 1) / 2).cast("int").alias("blocks"),
                              (F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(0)).alias("right")))
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"])
        named = staged(pairs.join(names, ["left", "right"]).drop("left", "right"), "pair-names")
        done.append(named.filter("blocks = 1").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        rows = named.filter("blocks > 1")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def deduplicate(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the one with the largest id stays (``kept``), and ``keep_id`` names it. A row
    repeated with the same id and text counts once. A row with a null id is kept only if
    no equal text has an id. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", ascii_lower(whole_text()).alias("text"))
    ids = staged(text_identities(texts, block_chars), "text-identities")
    groups = ids.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return ids.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def run_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, and the one of each group that stays."""
    return deduplicate(read_table(spark, folder, "documents"))


DEDUPLICATE_SQL = r"""
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
