"""Aligning the tokens of two tokenizers, and counting which token ids stand for each other.

Both tokenizers split the same bytes. Where tokens of both end at one byte, the text is cut
into groups, and the tokens of a group are linked.

A long text is cut into byte ranges that different tasks align. A range may start and end
within a group, so it gives a fragment: an open head, closed groups, and an open tail. Two
neighbouring fragments make one, whose new closed group is the left tail with the right
head. The order of such steps doesn't matter, so fragments are put together as a tree.

Neither tokenizer merges a letter with a space behind it. So a text falls into units, a word with
the spaces before it, whose tokens don't depend on their surroundings. Each task aligns a
unit once and looks it up afterwards.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import bounded_batches, read_table, staged
from keelson.llm.wordpieces import byte_letters, tokenizer_file

#: Texts of more bytes are aligned in ranges of this size.
RANGE_BYTES = 65_536
#: So many neighbouring fragments are put together at a time.
FAN_IN = 16
#: Counts of so many id pairs are broadcast (some 50 bytes each).
BROADCAST_PAIRS = 1_000_000
MAX_UNITS = 300_000

#: How A splits a text before it merges bytes, and the entry of its vocabulary that isn't text.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = ("<|endoftext|>",)

_SPACED = re.compile(r"  |\s (?!\S)")
_UNIT_START = re.compile(r"(?<=\S)(?= )|(?<=[^ ])(?= \S)")

Group = tuple[list[int], list[int]]
MARKS = np.array([",", "|", ";", "\n"], object)
NOTHING = ([], []), [], [], [], ([], [])
SUMMARY = "n_a long, n_b long, n_groups long, n_links long"
LINKS = "pairs array<long>, times array<long>"
FRAGMENT = (f"row long, place int, sound boolean, head_a array<int>, head_b array<int>, {SUMMARY}, shown string, {LINKS}, "
            "tail_a array<int>, tail_b array<int>")


def units(text: str | None) -> list[str]:
    """The units of a text behind a space; together they are that space and the text."""
    if not text:
        return []
    spaced = " " + text
    return _UNIT_START.split(spaced) if _SPACED.search(spaced) else [" " + part for part in text.split(" ")]


def byte_ranges(parts: Sequence[str], size: int) -> Iterator[tuple[list[str], int, int]]:
    """Cuts units into ranges of ``size`` bytes: (the units it touches, its start and end in them).

    A unit longer than that isn't cut.
    """
    lengths = np.array([len(p.encode()) for p in parts])
    ends = np.cumsum(lengths)
    cuts = np.arange(size, ends[-1], size)
    cuts = [0, *cuts[lengths[np.searchsorted(ends, cuts, "right")] <= size].tolist(), int(ends[-1])]
    for start, end in zip(cuts, cuts[1:]):
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
        before = int(ends[first] - lengths[first])
        yield list(parts[first:last + 1]), start - before, end - before


def _summed(owner: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums ``times`` over equal (owner, pair), in order of both."""
    base = int(pairs.max(initial=0)) + 1
    key = owner * base + pairs
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    return *np.divmod(key[new], base), np.add.reduceat(times[order], new) if len(new) else times


class TokenAligner:
    """Aligns a byte-level BPE file (A) with a sentencepiece BPE model (B)."""

    def __init__(self, byte_bpe: str, piece_bpe: str, max_units: int = MAX_UNITS):
        import sentencepiece
        import tiktoken

        with open(byte_bpe, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = {chr(c): b for b, c in ({b: b for b in range(256)} | byte_letters()).items()}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in SPECIAL}
        self.a = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.n_b = self.b.get_piece_size()
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.n_b)]
        self.sizes = [np.array([len(x) for x in table], "i8") for table in (self.bytes_a, self.bytes_b)]
        self.decimal = np.array([str(i) for i in range(max(len(self.bytes_a), self.n_b))], object)
        self.space_b = self.b.piece_to_id("▁")
        self.max_units = max_units
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.shown: list[str] = []
        self.facts = np.zeros((0, 6), "i8")  # sound, n_a, n_b, n_groups, n_links, distinct pairs
        self.pairs = self.times = np.zeros(0, "i8")

    def tokens(self, parts: Sequence[str]) -> list[Group]:
        """The ids of each unit in A and in B, whose model puts the first space itself."""
        of_b = self.b.encode([p[1:] for p in parts], num_threads=1)
        return [(self.a.encode_ordinary(p), b or [self.space_b]) for p, b in zip(parts, of_b)]

    def sound(self, part: str, ids: Group) -> bool:
        """Whether the tokens of both stand for exactly the unit's bytes."""
        data = part.encode()
        return (b"".join(map(self.bytes_a.__getitem__, ids[0])) == data
                and b"".join(map(self.bytes_b.__getitem__, ids[1])) == data)

    def groups(self, ids: Group, start: int = 0, end: float = float("inf")) -> tuple[list[Group], Group]:
        """The groups of tokens that end behind byte ``start``, up to ``end``, and those in no whole group."""
        (of_a, of_b), out, a, b = ids, [], [], []
        i = j = at_a = at_b = 0
        while i < len(of_a) or j < len(of_b):
            if j == len(of_b) or (i < len(of_a) and at_a <= at_b):
                at_a += len(self.bytes_a[of_a[i]])
                if start < at_a <= end:
                    a.append(of_a[i])
                i += 1
            else:
                at_b += len(self.bytes_b[of_b[j]])
                if start < at_b <= end:
                    b.append(of_b[j])
                j += 1
            if at_a == at_b and start < at_a <= end:
                out.append((a, b))
                a, b = [], []
        return out, (a, b)

    def _learn(self, parts: list[str]) -> None:
        """Aligns units that aren't known yet, all at once."""
        if not parts:
            return
        # A can read units in a row, unless white space at the end of one would join the next.
        parts.sort(key=lambda p: p[-1].isspace())
        joined = next((i for i, p in enumerate(parts) if p[-1].isspace()), len(parts))
        of_a = self.a.encode_ordinary("".join(parts[:joined]))
        of_a += chain.from_iterable(map(self.a.encode_ordinary, parts[joined:]))
        of_b = [ids or [self.space_b] for ids in self.b.encode([p[1:] for p in parts], num_threads=1)]
        data = [p.encode() for p in parts]
        if b"".join(map(self.bytes_b.__getitem__, chain.from_iterable(of_b))) != b"".join(data):
            good = {p for p, d, b in zip(parts, data, of_b) if b"".join(map(self.bytes_b.__getitem__, b)) == d}
            for part in parts:
                if part not in good:
                    self.index[part] = len(self.shown)
                    self.shown.append("")
            self.facts = np.concatenate([self.facts, np.zeros((len(parts) - len(good), 6), "i8")])
            return self._learn(list(good))
        token = [np.array(of_a, "i8"), np.fromiter(chain.from_iterable(of_b), "i8")]
        ends = [np.cumsum(size[t]) for size, t in zip(self.sizes, token)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        unit = np.searchsorted(np.cumsum([len(d) for d in data]), shared)  # of each group

        # Both sides' tokens in the order in which they are shown, each behind its mark.
        place = np.concatenate([2 * group[0], 2 * group[1] + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        new = np.diff(place, prepend=-1) > 0
        first = np.diff(unit[place // 2], prepend=-1) > 0
        text = np.empty(2 * len(order), object)
        text[::2] = MARKS[np.where(first, 3, np.where(new, np.where(place % 2 == 1, 1, 2), 0))]
        text[1::2] = self.decimal[np.concatenate(token)[order]]
        shown = "".join(text.tolist()).split("\n")[1:]

        # Distinct ids of each group and side, then every one of A with every one of B.
        (of_a, times_a), (of_b, times_b) = (
            np.unique(g * len(self.decimal) + t, return_counts=True) for g, t in zip(group, token))
        (group_a, of_a), (group_b, of_b) = np.divmod(of_a, len(self.decimal)), np.divmod(of_b, len(self.decimal))
        n = np.bincount(group_b, minlength=len(shared))
        starts, n = (np.cumsum(n) - n)[group_a], n[group_a]
        left = np.repeat(np.arange(len(of_a)), n)
        right = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner, pairs, times = _summed(unit[group_a[left]], of_a[left] * self.n_b + of_b[right], times_a[left] * times_b[right])

        counted = [np.bincount(c, minlength=len(parts)) for c in (unit[group[0]], unit[group[1]], unit)]
        n_links = np.bincount(owner, times, len(parts)).astype("i8")
        facts = np.stack([np.ones(len(parts), "i8"), *counted, n_links, np.bincount(owner, minlength=len(parts))], axis=1)
        self.index.update(zip(parts, range(len(self.shown), len(self.shown) + len(parts))))
        self.shown += shown
        self.facts = np.concatenate([self.facts, facts])
        self.pairs, self.times = np.append(self.pairs, pairs), np.append(self.times, times)

    def summarise(self, texts: Sequence[Sequence[str]]) -> dict[str, object]:
        """Columns that describe texts given as units: sound, SUMMARY, shown, LINKS.

        An unsound text, which one of the tokenizers alters, has no tokens.
        """
        wanted = set(chain.from_iterable(texts))
        if len(self.index) + len(wanted) > self.max_units:
            self._forget()
        self._learn([u for u in wanted if u not in self.index])
        lengths = np.array([len(t) for t in texts], "i8")
        owner = np.repeat(np.arange(len(texts)), lengths)
        unit = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), "i8", len(owner))
        sound = np.bincount(owner[self.facts[unit, 0] == 0], minlength=len(texts)) == 0
        ends = np.cumsum(lengths)
        shown = [";".join(map(self.shown.__getitem__, unit[e - n:e].tolist())) if ok else ""
                 for e, n, ok in zip(ends, lengths, sound)]
        owner, unit = owner[sound[owner]], unit[sound[owner]]
        sums = [np.bincount(owner, self.facts[unit, k], len(texts)).astype("i8") for k in range(1, 5)]

        key, again = np.unique(owner * len(self.shown) + unit, return_counts=True)
        owner, unit = np.divmod(key, max(len(self.shown), 1))
        n = self.facts[unit, 5]
        first = np.cumsum(self.facts[:, 5]) - self.facts[:, 5]
        place = np.repeat(first[unit] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner, pairs, times = np.repeat(owner, n), self.pairs[place], self.times[place] * np.repeat(again, n)
        owner, pairs, times = _summed(owner, pairs, times)
        offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return {
            "sound": sound, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums)), "shown": shown,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "times": pa.ListArray.from_arrays(offsets, pa.array(times))}

    def fragment(self, parts: list[str], start: int, end: int) -> tuple[Group, list[Group], list[str], list[Group], Group]:
        """What tokens that end in a byte range make: (head, groups, whole units, groups, tail)."""
        first, last = self.tokens([parts[0], parts[-1]])
        if len(parts) == 1:
            groups, tail = self.groups(first, start, end)
            return (groups[0], groups[1:], [], [], tail) if groups else (tail, [], [], [], ([], []))
        opening, _ = self.groups(first, start)
        before_last = sum(len(p.encode()) for p in parts[:-1])
        closing, tail = self.groups(last, 0, end - before_last)
        return opening[0], opening[1:], parts[1:-1], closing, tail


def linked(groups: Sequence[Group], n_b: int) -> Counter:
    """How often each id pair, as the number a * n_b + b, is linked in these groups."""
    out: Counter = Counter()
    for a, b in groups:
        times_b = Counter(b)
        for i, n in Counter(a).items():
            for j, m in times_b.items():
                out[i * n_b + j] += n * m
    return out


def show(groups: Sequence[Group]) -> str:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def _digest(shown: str | None) -> str:
    return hashlib.sha256(shown.encode()).hexdigest() if shown else ""


def _align_short(docs: DataFrame, files: tuple[str, str], key: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*files)
        for batch in batches:
            found = aligner.summarise([units(text) for text in batch["text"].to_pylist()])
            columns = {"doc_id": batch["doc_id"], **{c: pa.array(found[c]) for c in ("n_a", "n_b", "n_groups", "n_links")},
                       "groups_sha256": pa.array(map(_digest, found["shown"]), pa.string()),
                       "pairs": found["pairs"], "times": found["times"]}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(align, f"doc_id {key}, {SUMMARY}, groups_sha256 string, {LINKS}")


def _fragments(docs: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """The fragments of long texts (row, text), each made by a task of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                made = [(row, i, *piece) for i, piece in enumerate(byte_ranges(units(text), size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int32(), pa.list_(pa.string()), pa.int64(), pa.int64()))],
                    ["row", "place", "parts", "start", "end"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = TokenAligner(*files)
        for batch in batches:
            made = []
            for parts, start, end in zip(batch["parts"], batch["start"], batch["end"]):
                sound = all(map(aligner.sound, (parts[0], parts[-1]), aligner.tokens([parts[0], parts[-1]])))
                made.append((sound, *(aligner.fragment(list(parts), start, end) if sound else NOTHING)))
            found = aligner.summarise([whole for _, _, _, whole, _, _ in made])
            rows = []
            for i, (sound, head, opening, _, closing, tail) in enumerate(made):
                piece = _closed(aligner.n_b, opening)
                _add(piece, {c: found[c][i] for c in ("n_a", "n_b", "n_groups", "n_links", "shown")} | {
                    "links": Counter(dict(zip(found["pairs"][i].as_py(), found["times"][i].as_py())))})
                _add(piece, _closed(aligner.n_b, closing))
                rows.append(_fragment_row(batch["row"][i], batch["place"][i], bool(sound and found["sound"][i]), head, piece, tail))
            yield pd.concat(rows)

    pieces = docs.mapInArrow(cut, "row long, place int, parts array<string>, start long, end long")
    return pieces.repartition("row", "place").mapInPandas(align, FRAGMENT)


def _closed(n_b: int, groups: list[Group]) -> dict:
    """A summary of closed groups."""
    links = linked(groups, n_b)
    return {"n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups),
            "n_links": sum(links.values()), "shown": show(groups), "links": links}


def _add(left: dict, right: dict) -> None:
    """Appends the groups that ``right`` sums up to those of ``left``."""
    for c in ("n_a", "n_b", "n_groups", "n_links"):
        left[c] += int(right[c])
    left["shown"] = ";".join(filter(None, (left["shown"], right["shown"])))
    left["links"].update(right["links"])


def _fragment_row(row: int, place: int, sound: bool, head: Group, closed: dict, tail: Group) -> pd.DataFrame:
    links = closed["links"]
    return pd.DataFrame([{
        "row": row, "place": place, "sound": sound, "head_a": head[0], "head_b": head[1],
        **{c: closed[c] for c in ("n_a", "n_b", "n_groups", "n_links", "shown")},
        "pairs": list(links.keys()), "times": list(links.values()), "tail_a": tail[0], "tail_b": tail[1]}])


def _joined(fragments: DataFrame, n_b: int, fan_in: int) -> DataFrame:
    """Puts up to ``fan_in`` neighbouring fragments of each row together."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        head = tail = total = None
        for r in rows.itertuples():
            right = {c: getattr(r, c) for c in ("n_a", "n_b", "n_groups", "n_links", "shown")} | {
                "links": Counter(dict(zip(r.pairs, r.times)))}
            if total is None:
                head, total = (list(r.head_a), list(r.head_b)), right
            else:
                _add(total, _closed(n_b, [(tail[0] + list(r.head_a), tail[1] + list(r.head_b))]))
                _add(total, right)
            tail = (list(r.tail_a), list(r.tail_b))
        return _fragment_row(rows["row"].iloc[0], rows["place"].iloc[0] // fan_in, bool(rows["sound"].all()), head, total, tail)

    return fragments.groupBy("row", F.floor(F.col("place") / fan_in).alias("next")).applyInPandas(join, FRAGMENT)


def _align_long(docs: DataFrame, files: tuple[str, str], key: str, size: int, fan_in: int) -> DataFrame:
    n_b = TokenAligner(*files).n_b
    docs = staged(docs.withColumn("row", F.monotonically_increasing_id()), "long-texts")
    now = staged(_fragments(docs, files, size), "fragments")
    while (now.agg(F.max("place")).first()[0] or 0) > 0:
        now = staged(_joined(now, n_b, fan_in), "fragments")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                total = _closed(n_b, [(list(r.head_a), list(r.head_b))] if r.sound else [])
                if r.sound:
                    _add(total, {c: getattr(r, c) for c in ("n_a", "n_b", "n_groups", "n_links", "shown")} | {
                        "links": Counter(dict(zip(r.pairs, r.times)))})
                yield pd.DataFrame([{
                    "row": r.row, **{c: total[c] for c in ("n_a", "n_b", "n_groups", "n_links")},
                    "groups_sha256": _digest(total["shown"]), "pairs": list(total["links"].keys()),
                    "times": list(total["links"].values())}])

    done = now.mapInPandas(finish, f"row long, {SUMMARY}, groups_sha256 string, {LINKS}")
    return docs.select("row", "doc_id").join(done, "row").drop("row")


def align_documents(docs: DataFrame, files: tuple[str, str], size: int = RANGE_BYTES, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: doc_id, SUMMARY, groups_sha256, LINKS (distinct id pairs and how often each is linked).

    ``docs`` has doc_id and text. A null or empty text, or one that a tokenizer alters,
    has no tokens. Repeated rows and null ids give a row each; other columns are ignored.
    """
    bounded_batches(docs.sparkSession, "2m")
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = F.octet_length("text") <= size
    return _align_short(docs.filter(short), files, key).unionByName(_align_long(docs.filter(~short), files, key, size, fan_in))


def _with_counts(links: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """``links`` with the row of ``counts`` (pair, n_docs, best) of each one's pair.

    Up to ``limit`` counts are broadcast. Of more, those of frequent pairs are: fewer than
    ``limit`` pairs can have more than their sum / ``limit`` each. The links of rare pairs are shuffled.
    """
    n, total = counts.agg(F.count("*"), F.sum("n_docs")).first()
    if n <= limit:
        return links.join(F.broadcast(counts), "pair")
    often = F.col("n_docs") > total / limit
    frequent = F.broadcast(counts.filter(often))
    rare = links.join(frequent, "pair", "left_anti").join(counts.filter(~often).hint("shuffle_hash"), "pair")
    return links.join(frequent, "pair").unionByName(rare)


def score_alignment(docs: DataFrame, files: tuple[str, str], size: int = RANGE_BYTES, fan_in: int = FAN_IN,
                    broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    An id pair's count is the number of documents that hold it linked. ``n_best`` counts the links
    whose pair has its A id's highest count, ``count_sum`` sums the counts of all links. Odd rows
    are treated as in ``align_documents``; an empty table gives no rows.
    """
    n_b = TokenAligner(*files).n_b
    rows = staged(align_documents(docs, files, size, fan_in).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times").toDF(
        "row", "pair", "times")
    counts = staged(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "pair-counts")
    of_a = F.floor(F.col("pair") / n_b).alias("a")
    highest = F.broadcast(counts.groupBy(of_a).agg(F.max("n_docs").alias("most")))  # a row for each id of A at most
    counts = staged(counts.withColumn("a", of_a).join(highest, "a").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "pair-ranks")
    sums = _with_counts(links, counts, broadcast_pairs).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def run_align_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document agree."""
    files = tokenizer_file(tokenizers, "byte_bpe_50k.json"), tokenizer_file(tokenizers, "piece_bpe_32k.model")
    return score_alignment(read_table(spark, folder, "documents"), files)
