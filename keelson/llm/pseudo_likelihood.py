"""Language-model scores by masked pseudo-likelihood.

A small network sees the three words on either side of a masked one and predicts it. The
sum of a text's conditional log-probabilities, each word masked in turn, says how well it
reads. Words are counted over the whole corpus; the most frequent have ids of their own,
the others share a few by hash: such a word's probability is that of its id times the
word's part of all words with that id. Training masks every word of every document once: each
task trains its own copy of the network on its texts, and the copies are averaged, in rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import bounded_batches, read_table, staged, whole_text

#: Ids come in groups of 64: a word's probability is that of its group times its share in it.
GROUP = 64
VOCABULARY = 64 * GROUP
#: The last id stands beyond a text's ends; those before it are shared by rare words.
EDGE, SHARED = VOCABULARY - 1, 255
SIDE, WIDTH, HIDDEN = 3, 16, 32
#: Each round of training takes its own part of the documents.
ROUNDS = 2
STEP, BATCH = 0.1, 1024
#: Words scored at a time, few enough for a core's cache.
CHUNK = 1 << 11

SHAPES = {"embed": (VOCABULARY, WIDTH), "mix": (2 * SIDE * WIDTH, HIDDEN), "bias": (HIDDEN,),
          "group": (HIDDEN, GROUP), "group_bias": (GROUP,), "word": (HIDDEN, GROUP), "word_bias": (GROUP, GROUP)}


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts; words are in lower case and given by their hashes."""
    return _counted(_words(docs))


def _counted(texts: DataFrame) -> DataFrame:
    return texts.select(F.explode("words").alias("word")).groupBy("word").count()


def count_ids(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the words with an id of their own, in order of their ids; how often each id occurs)."""
    top = counts.orderBy(F.desc("count"), "word").limit(EDGE - SHARED).collect()
    hashes, by_id = np.array([r["word"] for r in top], "i8"), np.zeros(VOCABULARY)
    for shared, n in counts.groupBy(F.pmod("word", F.lit(SHARED))).agg(F.sum("count")).collect():
        by_id[EDGE - SHARED + shared] = n
    frequent = np.array([r["count"] for r in top], "i8")
    np.subtract.at(by_id, EDGE - SHARED + hashes % SHARED, frequent)
    by_id[:len(top)] = frequent
    return hashes, by_id


_ONES = np.ones(GROUP, "f4")


class Network:
    """Predicts a word from those on both sides."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights
        self.past = {name: np.ones_like(w) for name, w in weights.items()}

    @classmethod
    def fresh(cls, counts: np.ndarray) -> "Network":
        """Small random weights, and constants that give each word its frequency in the corpus."""
        random = np.random.default_rng(7)
        w = {k: (random.normal(0, 0.1, s) if len(s) == 2 else np.zeros(s)).astype("f4") for k, s in SHAPES.items()}
        table = (counts + 1.0).reshape(GROUP, GROUP)
        w["group_bias"] = np.log(table.sum(1) / table.sum()).astype("f4")
        w["word_bias"] = np.log(table / table.sum(1, keepdims=True)).astype("f4")
        return cls(w)

    @classmethod
    def unpacked(cls, flat: np.ndarray) -> "Network":
        parts = np.split(flat.astype("f4"), np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1])
        return cls({k: p.reshape(s).copy() for (k, s), p in zip(SHAPES.items(), parts)})

    def packed(self) -> np.ndarray:
        return np.concatenate([self.w[k].ravel() for k in SHAPES])

    def _forward(self, around: np.ndarray, target: np.ndarray):
        """(embeddings around, hidden units, scores of the groups, scores of the words in the target's group)."""
        w = self.w
        seen = w["embed"].take(around, axis=0).reshape(len(around), -1)
        hidden = seen @ w["mix"]
        hidden += w["bias"]
        np.tanh(hidden, out=hidden)
        both = []
        for name, bias in (("group", w["group_bias"]), ("word", w["word_bias"].take(target // GROUP, axis=0))):
            scores = hidden @ w[name]
            scores += bias
            # Hidden units lie between -1 and 1, so scores are seldom large enough for exp to overflow.
            if np.abs(w[name]).sum(0).max() + np.abs(w[f"{name}_bias"]).max() > 80:
                scores -= scores.max(1, keepdims=True)
            both.append(scores)
        return seen, hidden, *both

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """ln p(target | words around it), for rows of 2 * SIDE ids."""
        _, _, group, word = self._forward(around, target)
        row = np.arange(len(target))
        found = group[row, target // GROUP] + word[row, target % GROUP]
        return found - np.log(np.exp(group, out=group) @ _ONES) - np.log(np.exp(word, out=word) @ _ONES)

    def learn(self, around: np.ndarray, target: np.ndarray) -> None:
        """One step of gradient descent on a batch."""
        w, row = self.w, np.arange(len(target))
        seen, hidden, group, word = self._forward(around, target)
        for scores in (group, word):
            np.exp(scores, out=scores)
            scores /= (scores @ _ONES)[:, None]
        group[row, target // GROUP] -= 1
        word[row, target % GROUP] -= 1
        back = (group @ w["group"].T + word @ w["word"].T) * (1 - hidden**2)
        into = (back @ w["mix"].T).reshape(-1, WIDTH)
        self._descend("group", hidden.T @ group)
        self._descend("word", hidden.T @ word)
        self._descend("group_bias", group.sum(0))
        self._descend("word_bias", *_sum_rows(word, target // GROUP))
        self._descend("mix", seen.T @ back)
        self._descend("bias", back.sum(0))
        self._descend("embed", *_sum_rows(into, around.ravel()))

    def _descend(self, name: str, slope: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        """Moves weights against their slope, the less the steeper it has been so far (Adagrad)."""
        self.past[name][at] += slope**2
        self.w[name][at] -= STEP * slope / np.sqrt(self.past[name][at])


def _sum_rows(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums of the rows with equal ids, those ids)."""
    order = np.argsort(ids.astype("i2"), kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    return np.add.reduceat(rows[order], first), ids[first]


class WordIds:
    """Finds ids by word hash: those of frequent words, a shared one for any other."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def __call__(self, words: np.ndarray) -> np.ndarray:
        shared = EDGE - SHARED + words % SHARED
        if not len(self.hashes):
            return shared
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.order[at], shared)


def _windows(batch: pa.RecordBatch, ids: WordIds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids with edges around each text, where each word stands, number of words of each text)."""
    words, ends = np.asarray(batch["words"].values), np.asarray(batch["words"].offsets).astype("i8")
    sizes = np.diff(ends)
    at = np.arange(ends[0], ends[-1]) - ends[0] + SIDE * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    flat = np.full(sizes.sum() + SIDE * (len(sizes) + 1), EDGE)
    flat[at] = ids(words[ends[0]:ends[-1]])
    return flat, at, sizes


def _rare_words(batch: pa.RecordBatch, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For each text, its words with a shared id, and how often it has them."""
    ends, rare = batch["words"].offsets, np.flatnonzero(ids >= EDGE - SHARED)
    words = np.asarray(batch["words"].values)[ends[0].as_py():][rare]
    text = np.repeat(np.arange(len(sizes)), sizes)[rare]
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][:len(words)])
    times = np.diff(np.r_[first, len(words)])
    starts = np.searchsorted(text[first], np.arange(len(sizes) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(words[first], pa.int64()), pa.array(times, pa.int32())], ["word", "times"])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pairs)


_AROUND = np.array([i for i in range(-SIDE, SIDE + 1) if i])


def _words(docs: DataFrame) -> DataFrame:
    """(doc_id, draw, words): each text's words by their hashes, and a number that deals it to a round of training."""
    words = F.filter(F.split(F.lower(whole_text()), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("draw"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def train_network(docs: DataFrame, hashes: np.ndarray, by_id: np.ndarray) -> Network:
    """Trains on every document once. Each task's copy counts by the words it has seen.

    ``hashes`` and ``by_id`` are those of ``count_ids``.
    """
    return _trained(_words(docs), hashes, by_id)


def _trained(texts: DataFrame, hashes: np.ndarray, by_id: np.ndarray) -> Network:
    network = Network.fresh(by_id)

    def fit(flat: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, ids, seen = Network.unpacked(flat), WordIds(hashes), 0
            random = np.random.default_rng(11)
            for batch in batches:
                words, at, _ = _windows(batch, ids)
                at = random.permutation(at)
                for i in range(0, len(at), BATCH):
                    part = at[i:i + BATCH]
                    own.learn(words[part[:, None] + _AROUND], words[part])
                seen += len(at)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat)), pa.int32()), pa.array(own.packed() * float(seen), pa.float64()),
                     pa.array(np.full(len(flat), float(seen)))], ["at", "weighted", "seen"])

        return run

    for turn in range(ROUNDS):
        part = texts.filter(F.pmod("draw", F.lit(ROUNDS)) == turn)
        trained = part.mapInArrow(fit(network.packed()), "at int, weighted double, seen double")
        mean = trained.groupBy("at").agg((F.sum("weighted") / F.sum("seen")).alias("value")).toPandas()
        if len(mean):
            network = Network.unpacked(mean.sort_values("at")["value"].to_numpy())
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, log_likelihood, score.

    ``log_likelihood`` sums ln p(word | words around it) over the whole text; ``score`` is
    its mean per word, null for a text without words, whose sum is 0. A null text counts as
    empty. Repeated rows and null ids give a row each. An empty table gives no rows.
    """
    bounded_batches(docs.sparkSession, "8m")
    texts = staged(_words(docs), "words")  # counting, training and scoring read them
    counts = staged(_counted(texts), "word-counts")
    hashes, by_id = count_ids(counts)
    flat = _trained(texts, hashes, by_id).packed()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, ids = Network.unpacked(flat), WordIds(hashes)
        for batch in batches:
            words, at, sizes = _windows(batch, ids)
            logs = [np.zeros(0)] + [
                network.log_probability(words[part[:, None] + _AROUND], words[part])
                for part in (at[i:i + CHUNK] for i in range(0, len(at), CHUNK))]
            total = np.concatenate([[0.0], np.cumsum(np.concatenate(logs), dtype="f8")])
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(total[ends] - total[ends - sizes]),
                 _rare_words(batch, words[at], sizes)],
                ["doc_id", "n_words", "by_ids", "rare"])

    key = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(
        run, f"doc_id {key}, n_words long, by_ids double, rare array<struct<word: long, times: int>>")
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scores-by-ids")
    of_id = F.get(F.lit(by_id[EDGE - SHARED:EDGE].tolist()), F.pmod("word", F.lit(SHARED)).cast("int"))
    parts = counts.select("word", (F.log("count") - F.log(of_id)).alias("part"))
    rare = scored.select("row", F.inline("rare")).join(parts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("part")).alias("within_ids"))
    scored = scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("by_ids") + F.coalesce("within_ids", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document reads to a network trained on all of them."""
    return score_documents(read_table(spark, folder, "documents"))
