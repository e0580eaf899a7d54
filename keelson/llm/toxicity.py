"""Toxicity scores from weak supervision.

Many voters look at a text: insults and word beginnings found with toxic labels, and signs
of shouting. Each votes "toxic" or abstains. A generative model estimates from their votes
how often each is right, and which ones vote together, so that a crowd of like voters
counts as one. Its posterior labels train a linear classifier, which scores every text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import gather_small, read_table, staged, whole_text

#: Labelled rows used for training, at most; chosen by a hash of the id.
SAMPLE_ROWS = 20_000
MAX_VOTERS = 256
STEM = 4
MIN_SHARE = 0.01
#: English insults that vote even if no label shows them.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
SIGNS = {"!!": r"!{2,}", "$#": r"[#$%*&@]{3,}", "ABC": r"\b\p{Lu}{4,}\s+\p{Lu}{4,}\b"}


def held_out(doc_id: Column) -> Column:
    """True for one document in five, whose labels are never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def word_signs(text: Column) -> Column:
    """The distinct words of a text in lower case, and the beginnings of the longer ones as ``abcd*``."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return F.array_union(words, stems)


def votes(text: Column, voters: Sequence[str]) -> Column:
    """The voters that call a text toxic."""
    shown = [F.when(text.rlike(SIGNS[v]), F.lit(v)) for v in voters if v in SIGNS]
    words = F.array_intersect(word_signs(text), F.array(*[F.lit(v) for v in voters if v not in SIGNS]).cast("array<string>"))
    return F.concat(words, F.array_compact(F.array(*shown))) if shown else words


def find_voters(sample: DataFrame) -> list[str]:
    """Words and beginnings that stand in toxic texts far more often than chance explains.

    A sign's evidence is the log-likelihood ratio of its own share of toxic texts to the
    overall share. It must exceed the logarithm of the number of signs, so that about one
    in all of them would pass by chance, and one toxic text in a hundred must have it, so
    that a group of copies can't vouch for its own words. A word's beginning replaces the
    word if its evidence is stronger, as with insults that are inflected.
    """
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return [*INSULTS, *SIGNS]
    counts = staged(sample.select("toxic", F.explode(word_signs(F.col("text"))).alias("sign")).filter("sign <> ''")
                    .groupBy("sign").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")), "sign-counts")
    share, base = F.col("toxic") / F.col("n"), toxic / n
    clean = F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.ln(share / base) + F.when(clean > 0, clean * F.ln((1 - share) / (1 - base))).otherwise(0)
    best = (counts.withColumn("evidence", evidence).filter((F.col("toxic") >= MIN_SHARE * toxic) & (share > 0.5))
            .filter(F.col("evidence") > float(np.log(max(counts.count(), 2)))))
    found = {r["sign"]: r["evidence"] for r in best.orderBy(F.desc("evidence"), "sign").limit(4 * MAX_VOTERS).collect()}
    words: dict[str, float] = {}
    for sign, value in found.items():
        if not sign.endswith("*"):
            words[sign[:STEM] + "*"] = max(value, words.get(sign[:STEM] + "*", 0))
    stems = {s for s in found if s.endswith("*") and found[s] > words.get(s, 0)}
    kept = [s for s in found if s in stems or (not s.endswith("*") and s[:STEM] + "*" not in stems)][:MAX_VOTERS]
    return list(dict.fromkeys([*kept, *(i for i in INSULTS if i[:STEM] + "*" not in stems), *SIGNS]))


def needed_voters(cast: np.ndarray, toxic: np.ndarray, voters: Sequence[str]) -> list[int]:
    """Columns of the voters that find toxic texts which no stronger voter finds.

    ``voters`` come strongest first. Words that merely stand beside an insult, as in copies
    of one text, find nothing of their own. The fixed insults and signs always stay.
    """
    fixed, found, kept = {*INSULTS, *SIGNS}, np.zeros(len(cast), bool), []
    for i, voter in enumerate(voters):
        own = (cast[:, i] > 0) & (toxic > 0) & ~found
        if voter in fixed or own.sum() >= max(2, MIN_SHARE * toxic.sum() / 4):
            kept.append(i)
            found |= cast[:, i] > 0 if voter not in SIGNS else False
    return kept


def label_model(cast: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of "toxic" for each row of a 0/1 matrix of votes.

    Expectation-maximisation over the voters' hit rates in toxic and in other texts. Rates
    are estimated half from the posterior, half from ``labels``, which keeps voters for
    rare kinds of toxic text from being outvoted. A vote's evidence is divided by the number
    of like votes on the same text: the sum of the voters' correlations beyond what the
    class explains. Silence of all voters counts as a vote of its own.
    """
    cast = np.hstack([cast, ~cast.any(axis=1, keepdims=True)])
    posterior = labels.astype(float)
    for _ in range(rounds):
        toxic = (posterior + labels) / 2
        prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
        hit = (toxic @ cast + 0.05) / (toxic.sum() + 1)
        false = ((1 - toxic) @ cast + 0.05) / ((1 - toxic).sum() + 1)
        rest = cast - np.outer(toxic, hit) - np.outer(1 - toxic, false)
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        correlation = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
        crowd = np.maximum(1, cast @ np.where(correlation > 0.3, correlation, 0))
        odds = np.log(prior / (1 - prior)) + (cast / crowd) @ np.log(hit / false)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(cast: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.hstack([cast, np.ones((len(cast), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-6), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """The classifier's weight of each voter, and its constant under the empty string.

    Learns from ``sample_rows`` labelled rows at most, none of them held out. Without toxic
    labels the fixed insults alone decide.
    """
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    known = gather_small(staged(known, "known-labels"), sample_rows)
    sample = staged(docs.select("doc_id", whole_text().alias("text")).join(known, "doc_id").select("text", "toxic"), "labelled-texts")
    voters = find_voters(sample)
    rows = sample.select("toxic", votes(F.col("text"), voters).alias("votes")).toPandas()
    toxic = rows["toxic"].to_numpy()
    if not len(toxic) or not toxic.any():
        return {"": -3.0} | {word: 6.0 for word in INSULTS}
    at = {v: i for i, v in enumerate(voters)}
    cast = np.zeros((len(rows), len(voters)))
    for i, found in enumerate(rows["votes"]):
        cast[i, [at[v] for v in found]] = 1
    kept = needed_voters(cast, toxic, voters)
    cast, voters = cast[:, kept], [voters[i] for i in kept]
    weights = fit_linear(cast, label_model(cast, toxic))
    return {v: float(w) for v, w in zip([*voters, ""], weights)}


def score(docs: DataFrame, weights: dict[str, float], name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null counts as empty."""
    voters = [v for v in weights if v]
    table = F.create_map(*[F.lit(x) for v in voters for x in (v, weights[v])])
    odds = F.aggregate(votes(whole_text(), voters), F.lit(weights[""]), lambda sum_, v: sum_ + table[v])
    return docs.withColumn(name, 1 / (1 + F.exp(-odds)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and toxic (0/1). Only texts are scored: id, language and source
    play no part. Empty and null texts get the score of a text without any vote. Repeated
    rows and null ids give a row each. Empty tables give no rows.
    """
    scored = score(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is probably toxic; columns stay as they are."""
    return score(docs, train(docs, labels), "toxicity score").filter(F.col("toxicity score") < 0.5).select(docs.columns)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels table."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
