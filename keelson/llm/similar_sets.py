"""Near-duplicate documents: an exact similarity join of their sets of word shingles.

Two sets of Jaccard similarity t or more differ in few shingles. All possible shingles are
dealt to segments by hash. If there are more segments than differing shingles, some
segments are equal in both sets, so documents that share no segment need no comparison.

* Sizes are banded, since the number of differing shingles depends on them. A document is
  indexed in its own band and those of smaller sets that could still match it.
* A few more segments than needed are made, and as many left out, dearest first: those
  with the fewest uncommon shingles, which unrelated documents may share. The order depends
  on a segment's content alone, so both documents of a pair leave out the same ones.
* Very small sets may differ in one shingle only. There, where that costs less, the whole
  set is indexed with every subset that lacks one shingle.
* A sketch of each set bounds from below in how many shingles two sets differ, which spares
  most comparisons of texts that are alike but not enough.
* The other documents that share a segment are compared exactly. In each segment all are compared
  with one document first, then with a few more those that are not in their groups yet; documents
  that this joins need no comparison with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.tables import ascii_lower, bounded_batches, gather_small, read_table, staged, whole_text

WORDS, PERCENT = 4, 85
BAND_GROWTH = 1.3
#: Segments beyond those needed, as a share.
SPARE = 0.5
#: Rows that a chance match is worth when ways to index a band are compared.
CHANCE_COST = 20.0
#: Common shingles are looked for in so many documents; they order segments and decide nothing.
SAMPLE_DOCS, COMMON_SHARE = 5_000, 0.002
BROADCAST_ROWS = 4_000_000
#: With so many documents of each segment its others are compared, turn by turn, before any other pairs are.
PIVOTS = (1, 12)
#: Sets that differ in more shingles than a sketch has bits look alike to it: 64 bits for each of these.
SKETCH = [f"sketch{i}" for i in range(16)]

_ODD = 0x9E3779B97F4A7C15


def _salt(n: int) -> np.uint64:
    return np.uint64(n * _ODD % 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, from the words' own hashes.

    Fewer words make one shingle of them all; none make an empty set.
    """
    if not len(words):
        return words
    n = min(size, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = _mix(runs * np.uint64(_ODD) + words[i:len(words) - n + 1 + i])
    return np.unique(_mix(runs + np.uint64(n)))


def band_of(size: int) -> int:
    """The number of the size band; band b holds sizes from band_start(b) on."""
    band = int(math.log(size) / math.log(BAND_GROWTH)) if size > 1 else 0
    while band_start(band + 1) <= size:
        band += 1
    while band_start(band) > size:
        band -= 1
    return band


def band_start(band: int) -> int:
    return math.ceil(BAND_GROWTH**band)


def band_plan(band: int, percent: int) -> tuple[int, int, bool]:
    """(shingles that may differ, segments, whole set with one-deletion subsets?) of a band.

    The smaller set of a pair has this band's size, the larger at most 100 / percent times
    as many shingles; then they differ in (100 - percent) / percent of the smaller at most.
    """
    largest = band_start(band + 1) - 1
    differ = largest * (100 - percent) // percent
    if differ == 0:
        return 0, 1, False
    segments = differ + 1 + math.ceil(SPARE * (differ + 1))
    chance = segments * math.exp(-largest / segments)
    deletions = differ == 1 and largest + 1 < differ + 1 + CHANCE_COST * chance
    return differ, 1 if deletions else segments, deletions


def signatures(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets of ``percent`` similarity or more share at least one.

    ``common`` is a sorted array of frequent shingles.
    """
    n, out = len(shingles), []
    for band in range(band_of(-(-n * percent // 100)), band_of(n) + 1):
        if band_start(band) == band_start(band + 1):
            continue
        differ, segments, deletions = band_plan(band, percent)
        base = _mix(shingles + _salt(band))
        if segments == 1:
            whole = base.sum(dtype=np.uint64, keepdims=True)
            keys = np.append(whole - base, whole) if deletions else whole
            out.append(_mix(keys + np.uint64(band)))
            continue
        at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
        rare = (common[at] != shingles).astype(np.int64) if len(common) else np.ones(n, np.int64)
        seed = 0
        while True:
            mixed = _mix(base + np.uint64(seed))
            where = (mixed % np.uint64(segments)).astype(np.int64)
            filled = np.bincount(where, minlength=segments) > 0
            order = np.argsort(where, kind="stable")
            starts = np.flatnonzero(np.diff(where[order], prepend=-1))
            keys = _mix(np.add.reduceat(_mix(mixed[order]), starts) + np.flatnonzero(filled).astype(np.uint64) + _salt(seed))
            weight = np.add.reduceat(rare[order], starts)
            # Of the segments equal in both sets some may be empty in both; those can't be matched.
            sure = segments - differ - int(segments - filled.sum())
            keep = len(keys) - max(sure, 1) + 1
            out.append(keys[np.lexsort((keys, -weight))[:keep]])
            if sure >= 1:
                break
            seed += 1
    return np.concatenate(out)


def _word_hashes(docs: DataFrame) -> DataFrame:
    words = F.filter(F.split(ascii_lower(whole_text()), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return docs.select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def _each_set(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        lists = batch["words"]
        words, ends = np.asarray(lists.values).view("u8"), np.asarray(lists.offsets)
        yield batch["doc_id"], [shingle_set(words[a:b], size) for a, b in zip(ends[:-1], ends[1:])]


def _fingerprint(shingles: np.ndarray) -> int:
    total = _mix(shingles).sum(dtype=np.uint64, keepdims=True)
    return int(_mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Integers whose bits tell whether an odd number of shingles fell on each."""
    bits = 64 * len(SKETCH)
    odd = np.bincount((_mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view("i8")


def _may_match(a: str, b: str, percent: int) -> Column:
    """False if sizes or sketches show that two sets are not similar enough.

    Sets that differ in d shingles have sketches that differ in d bits at most, and similar
    ones differ in (100 - percent) / (100 + percent) of the sum of their sizes at most.
    """
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    bits = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH)
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & (bits * (100 + percent) <= (100 - percent) * (size_a + size_b)))


def _outline() -> list[Column]:
    """Aggregates of ``about`` that bound the sizes and sketches of a group's sets."""
    return [F.min("about.n_shingles").alias("least"), F.max("about.n_shingles").alias("most"),
            *[F.bit_and(f"about.{s}").alias(f"all_{s}") for s in SKETCH], *[F.bit_or(f"about.{s}").alias(f"any_{s}") for s in SKETCH]]


def _may_match_any(one: str, percent: int) -> Column:
    """False if the outline of a group shows that none of its sets is similar enough to ``one``.

    A bit that all of the group's sketches have alike, and ``one`` has not, differs from each of them.
    """
    size = F.col(f"{one}.n_shingles")
    bits = sum(F.bit_count(F.col(f"{one}.{s}").bitwiseAND(F.bitwise_not(f"any_{s}")))
               + F.bit_count(F.bitwise_not(F.col(f"{one}.{s}")).bitwiseAND(F.col(f"all_{s}"))) for s in SKETCH)
    return ((100 * F.col("most") >= percent * size) & (100 * size >= percent * F.col("least"))
            & (bits * (100 + percent) <= (100 - percent) * (size + F.col("most"))))


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of every document: equal sets share a 64-bit set_id."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _each_set(batches, size):
            sketches = np.array([_sketch(s) for s in sets], "i8").reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(_fingerprint, sets)), pa.int64()),
                 *map(pa.array, sketches.T)], ["doc_id", "n_shingles", "set_id", *SKETCH])

    return _word_hashes(docs).mapInArrow(build, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{s} long" for s in SKETCH))


def _contents(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, set_id, shingles) of every document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _each_set(batches, size):
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate([np.zeros(0, "u8"), *sets]).view("i8")
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(list(map(_fingerprint, sets)), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], ["doc_id", "set_id", "shingles"])

    return _word_hashes(docs).mapInArrow(build, "doc_id long, set_id long, shingles array<long>")


def _common_shingles(docs: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """Shingles of many documents, from a sample: 1 / COMMON_SHARE times a set's size at most."""
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLE_DOCS / max(n_docs, 1)))
    counts = _contents(docs.filter(drawn), size).select(F.explode("shingles").alias("s")).groupBy("s").count()
    rows = counts.filter(F.col("count") >= COMMON_SHARE * SAMPLE_DOCS).select("s").toPandas()
    return np.sort(rows["s"].to_numpy("i8").view("u8"))


def _index(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(key, set_id): the signatures of every set; a set that a task meets again is left out."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _each_set(batches, size):
            keys, ids = [np.zeros(0, "u8")], []
            for shingles in sets:
                set_id = _fingerprint(shingles)
                if len(shingles) and set_id not in seen:
                    seen.add(set_id)
                    keys.append(signatures(shingles, common, percent))
                    ids.append((set_id, len(keys[-1])))
            owners = np.repeat(np.array([i for i, _ in ids], "i8"), np.array([n for _, n in ids], "i8"))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view("i8")), pa.array(owners)], ["key", "set_id"])

    return _word_hashes(docs).mapInArrow(build, "key long, set_id long")


def _shared_keys(index: DataFrame) -> DataFrame:
    """The distinct rows of ``index`` whose key more than one set has, in one pass over sorted rows."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, given = (np.zeros(0, "i8"), np.zeros(0, "i8")), False  # the row before, and whether it was given out
        for batch in batches:
            key, owner = np.append(last[0], batch["key"]), np.append(last[1], batch["set_id"])
            if not len(key):
                continue
            new = np.append(True, (np.diff(key) != 0) | (np.diff(owner) != 0))
            key, owner = key[new], owner[new]
            same = key[1:] == key[:-1]
            keep = np.append(same, False) | np.append(False, same)
            given_last = keep[-1] or (len(key) == 1 and given)
            keep[0] &= not given
            last, given = (key[-1:], owner[-1:]), given_last
            yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(owner[keep])], ["key", "set_id"])

    return index.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(runs, "key long, set_id long")


def _without_repeats(shared: DataFrame) -> DataFrame:
    """``shared`` (key, set_id) with one key of those that the very same sets share.

    Near copies share most of their segments; one tells as much as all of them.
    """
    owners = [F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"owners{i}") for i in range(2)]
    of_key = shared.groupBy("key").agg(F.count("*").alias("n"), *owners)
    return shared.join(of_key.groupBy("n", "owners0", "owners1").agg(F.min("key").alias("key")).select("key"), "key")


def _split_keys(known: DataFrame) -> DataFrame:
    """(key, hub) of the keys in ``known`` that several groups share: the hub is the document that has the key and
    meets most others in all such keys, so that variants of one text have it as their hub in nearly all of theirs."""
    split = (known.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("one"), F.max("component").alias("other"))
             .filter("one < other").select("key", "n"))
    met = known.select("key", "member").join(split, "key")
    often = met.groupBy("member").agg(F.sum("n").alias("met"))
    return met.join(often, "member").groupBy("key").agg(F.max_by("member", F.struct("met", F.xxhash64("member"))).alias("hub"))


def _groups_met(known: DataFrame, split: DataFrame, percent: int) -> DataFrame:
    """(one, of_one, component): documents, and other groups with a key of theirs that may hold similar sets.

    Each group is met from one side at least. Alike documents share hundreds of keys, most with the same hub; so they
    meet at hubs, where their lists of keys tell whether they share any, and not once in every key.
    """
    met = known.join(split, "key")
    parts = met.groupBy("hub", "component").agg(F.count("*").alias("n"), F.collect_set("key").alias("keys"), *_outline())
    main = parts.groupBy("hub").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    one = met.join(main, "hub").filter("component <> main").groupBy(
        "hub", F.col("member").alias("one"), F.col("component").alias("part"), F.col("about").alias("of_one")).agg(
        F.collect_set("key").alias("keys_of_one"))
    apart = ((one["hub"] == parts["hub"]) & (F.col("part") != F.col("component")) & _may_match_any("of_one", percent)
             & F.arrays_overlap("keys_of_one", "keys"))
    return one.join(parts, apart).select("one", "of_one", "component")


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words are what white space separates, with A-Z in lower case. Two documents link when
    their sets of distinct ``size``-word shingles have a Jaccard similarity of ``percent``
    / 100 or more; ``component_id`` is the smallest id reachable by links. Fewer words than
    ``size`` make one shingle of them all. Null texts and texts without words link with
    nothing. A null id has a null component. Of rows with one id, each has its own
    text's component. An empty table gives no rows. Other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = staged(_profiles(docs, size), "set-profiles")
    named = profile.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    about = ["n_shingles", *SKETCH]
    sets = staged(named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *[F.max(c).alias(c) for c in about]), "sets")

    docs = docs.filter("doc_id IS NOT NULL")
    index = _index(docs, size, percent, _common_shingles(docs, size, profile.count()))
    shared = staged(_without_repeats(staged(_shared_keys(index), "all-shared-keys")).join(sets, "set_id").select(
        "key", F.col("doc_id").alias("member"), "set_id", F.struct(*about).alias("about")), "shared-keys")
    members = staged(shared.select(F.col("member").alias("doc_id"), F.col("set_id").alias("wanted")).distinct(), "candidates")
    texts = docs.join(gather_small(members.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi")
    contents = staged(_contents(texts, size).join(gather_small(members, BROADCAST_ROWS), "doc_id")
                      .filter("set_id = wanted").select("doc_id", "shingles"), "candidate-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        one = contents.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
        two = contents.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - both
        return staged(pairs.join(one, "a").join(two, "b").filter(100 * both >= percent * union).select("a", "b"), "similar-pairs")

    def grouped(groups: DataFrame | None) -> DataFrame:
        """``shared`` with the group that each member is known to be in, its own at first."""
        if groups is None:
            return shared.withColumn("component", F.col("member"))
        return shared.join(groups.withColumnRenamed("node", "member"), "member", "left").withColumn(
            "component", F.coalesce("component", "member"))

    links = groups = tried = None
    for turn, n_pivots in enumerate(PIVOTS):
        known = grouped(groups)
        drawn = [F.min_by(F.struct("member", "about", "component"), F.xxhash64("member", F.lit(turn), F.lit(i)))
                 for i in range(n_pivots)]
        pivots = known.groupBy("key").agg(F.array_distinct(F.array(*drawn)).alias("pivots")).select(
            "key", F.explode("pivots").alias("pivot"))
        apart = (F.col("component") != F.col("pivot.component")) & _may_match("about", "pivot.about", percent)
        pairs = known.join(pivots, "key").filter(apart).select(
            F.greatest("member", "pivot.member").alias("a"), F.least("member", "pivot.member").alias("b")).distinct()
        pairs = staged(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pivot-pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = linked(pairs) if links is None else links.unionByName(linked(pairs))
        groups = connected_components(links)

    # What is left to compare is gathered by document and group, and each group's members are looked up once, not in
    # every segment.
    known = grouped(groups)
    wanted = staged(_groups_met(known, staged(_split_keys(known), "split-keys"), percent).distinct(), "document-groups")
    members = known.select("member", "about", "component").distinct()
    both = (wanted["component"] == members["component"]) & _may_match("about", "of_one", percent)
    rest = (wanted.join(members, both).select(F.greatest("one", "member").alias("a"), F.least("one", "member").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = linked(staged(rest, "other-pairs"))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    found = sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return (profile.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))
