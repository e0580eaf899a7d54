"""The language model learns from context, measured on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np

from keelson.llm import pseudo_likelihood as P


def sentences(n: int, seed: int, words: int = 40) -> str:
    """Made-up text in which each word allows only two next ones."""
    pick, at, out = random.Random(seed), 0, []
    for _ in range(n):
        at = (2 * at + pick.randrange(2) + 1) % words
        out.append(f"word{at}")
    return " ".join(out)


def test_training_helps_on_unseen_text(spark):
    docs = spark.createDataFrame([(i, sentences(500, i)) for i in range(300)], "doc_id long, text string")
    hashes, by_id = P.count_ids(P.count_words(docs))
    trained = P.train_network(docs, hashes, by_id)

    unseen = sentences(2000, 999)
    shuffled = unseen.split()
    random.Random(1).shuffle(shuffled)

    def score(network: P.Network, text: str) -> float:
        rows = P._words(spark.createDataFrame([(0, text)], "doc_id long, text string")).first()["words"]
        ids = np.r_[[P.EDGE] * P.SIDE, P.WordIds(hashes)(np.array(rows, "i8")), [P.EDGE] * P.SIDE]
        at = np.arange(P.SIDE, len(ids) - P.SIDE)
        return float(network.log_probability(ids[at[:, None] + P._AROUND], ids[at]).mean())

    assert score(trained, unseen) > score(P.Network.fresh(by_id), unseen) + 1
    assert score(trained, unseen) > score(trained, " ".join(shuffled)) + 1


def test_an_empty_table_gives_no_rows_and_further_columns_do_no_harm(spark):
    schema = "doc_id long, text string, words string, n_words int, score string, word int"
    assert P.score_documents(spark.createDataFrame([], schema)).count() == 0
    row = P.score_documents(spark.createDataFrame([(1, "one two two", "a", 9, "b", 3)], schema)).first()
    assert (row["doc_id"], row["n_words"]) == (1, 3) and row["score"] < 0


def test_texts_are_split_into_words_once(spark, monkeypatch):
    """Counting, training and scoring read the same words instead of splitting every text again."""
    split, words = [], P._words
    monkeypatch.setattr(P, "_words", lambda docs: split.append(docs) or words(docs))
    docs = spark.createDataFrame([(i, sentences(50, i)) for i in range(20)], "doc_id long, text string")
    assert P.score_documents(docs).count() == 20 and len(split) == 1


def test_probabilities_sum_to_one_also_for_large_weights():
    """Scores beyond what exp can hold give no infinite or missing value."""
    for scale in (1, 400):
        network = P.Network.fresh(np.arange(P.VOCABULARY))
        network.w["word"] *= scale
        around = np.tile(np.arange(2 * P.SIDE), (P.VOCABULARY, 1))
        total = np.exp(network.log_probability(around, np.arange(P.VOCABULARY)).astype("f8")).sum()
        assert abs(total - 1) < 1e-3
