"""The text jobs against plain versions of what they compute, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from keelson.llm import (
    chunk_encoding, components, decontaminate, exact_dedup, pseudo_likelihood, secrets, sharding, similar_sets, token_files,
    toxicity, warc,
)
from keelson.llm.wordpieces import WordEncoder, tokenizer_file

WORDS = "river stone light garden winter letter bridge music paper silver morning window forest harbour candle".split()


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def near(text: str, changes: int, seed: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"word{pick.randrange(10**6)}"
    return " ".join(words)


BASE = prose(300, 1)
TEXTS = [
    BASE, BASE, BASE.upper(), None, "", " \t\n", "one two", "One TWO", "Ärger ärger Σας it's 12.5 %%% <|endoftext|> x",
    *[near(BASE, k, k) for k in (1, 2, 4, 8, 12)], *[near(prose(9, 5), k, k) for k in (0, 1, 1)],
    prose(5000, 3), near(prose(5000, 3), 20, 4), prose(40, 6), "a\x1cb\x00c İ ẞ", "x" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_dedup_equals_grouping_by_text(docs, nothing):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lower(t), []).append(i)
    for block in (7, 32_768):
        rows = exact_dedup.deduplicate(docs, block).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            group = groups[lower(TEXTS[r["doc_id"]])]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
            assert r["text_sha256"] == hashlib.sha256(lower(TEXTS[r["doc_id"]]).encode()).hexdigest()
    assert exact_dedup.deduplicate(nothing).count() == 0


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(docs, nothing, size, percent):
    def shingles(text):
        words = [w for w in re.split("[ \t-\r]+", lower(text)) if w]
        n = min(size, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = similar_sets.similar_documents(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_sets.similar_documents(nothing, size, percent).count() == 0


def test_similar_sets_always_share_a_signature():
    pick, common = np.random.default_rng(3), np.zeros(0, "u8")
    for n in [*range(1, 60), 150, 400, 1500]:
        one = np.unique(pick.integers(0, 2**63, n).astype("u8"))
        for swapped in range(n):
            two = np.unique(np.append(one[swapped:], pick.integers(0, 2**63, swapped // 2).astype("u8")))
            both = len(np.intersect1d(one, two))
            if 100 * both < 85 * (len(one) + len(two) - both):
                break
            assert np.intersect1d(similar_sets.signatures(one, common, 85), similar_sets.signatures(two, common, 85)).size


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_tokens_equal_encoding_the_whole_text(spark, docs, nothing, scratch):
    path = tokenizer_file()
    tokenizer = WordEncoder(path).tokenizer
    plain = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    for r in chunk_encoding.encode_documents(docs, path).collect():
        assert r["tokens"] == plain[r["doc_id"]]
    for r in chunk_encoding.round_trip(docs, path).collect():
        ids = plain[r["doc_id"]]
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert r["n_tokens"] == len(ids) and r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    folder = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, folder, path)
    start = 0
    for r in sorted(token_files.digest_tokens(token_files.read_token_files(spark, folder)).collect()):
        ids = np.array([*plain[r["doc_id"]], 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert chunk_encoding.round_trip(nothing, path).count() == 0


def test_shared_chunks_are_encoded_once():
    encoder = chunk_encoding.ChunkEncoder(tokenizer_file())
    encoder.encode("Before. " + BASE)
    before = len(encoder.chunks)
    encoder.encode("Something else stands here: " + BASE)
    assert encoder.reused > 0 and len(encoder.chunks) - before <= 3


def test_secrets_by_pattern_and_by_entropy(spark):
    # All credentials here are made up for the test.
    texts = [
        "é password = 'abcdefghijkl' and token: short", "key AKIAABCDEFGHIJKLMN1 end", "0123456789abcdef0", None, "",
        "run q8Zt3LmX0vRb7YcK5nWd2HsJ now", "id 123e4567-e89b-12d3-a456-426614174000", "zzzzzzzzzzzzzzzzzzzzzzzz1",
        "secret=abcdefghijklmnop secret=abcdefghijklmnop",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(docs).collect()}
    assert spans == {0: "assign:2:26", 1: "access:4:23", 2: "hex:0:17", 3: "", 4: "", 5: "random:4:28", 6: "", 7: "",
                     8: "assign:0:23,assign:24:47"}


def test_random_keys_are_found_behind_names_and_without_digits(spark):
    # All keys here are made up for the test.
    pick = random.Random(4)
    kinds = {"hex": "0123456789ABCDEF", "lower": "abcdefghijklmnopqrstuvwxyz", "mixed": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    rows = [(f"{kind} {mark}", f"see {mark}{''.join(pick.choices(letters, k=40))} there")
            for kind, letters in kinds.items() for mark in ("", "key=", "/blob/", "sig-") for _ in range(50)]
    plain = ["the small-boat-left-the-quiet-harbour", "internationalization/of/the/settings", "-" * 50]
    docs = spark.createDataFrame(rows + [("plain", t) for t in plain], "doc_id string, text string")
    found = secrets.scan_secrets(docs).toPandas()
    shares = found["spans"].str.contains("random").groupby(found["doc_id"]).mean()
    assert shares.pop("plain") == 0 and len(shares) == 12 and shares.min() >= 0.94


def test_allowed_parts_hide_no_key_beside_them(spark):
    # All keys here are made up for the test.
    key = "q8Zt3LmX0vRb7YcK5nWd2HsJ9fTg"
    hidden = [f"{mark}{key}" for mark in ("2024-01-01-", "/examples/", "example=", "path/placeholder/")]
    plain = ["123e4567-e89b-12d3-a456-426614174000", "/items/123e4567-e89b-12d3-a456-426614174000/2024-01-01",
             "sha256-" + (key * 2)[:43] + "="]
    docs = spark.createDataFrame(list(enumerate(hidden + plain)), "doc_id long, text string")
    spans = [r["spans"] for r in secrets.scan_secrets(docs).orderBy("doc_id").collect()]
    assert ["random" in s for s in spans] == [True] * len(hidden) + [False] * len(plain)


def test_token_offsets_hold_with_small_files(spark, scratch):
    docs = spark.createDataFrame([(i, f"text number {i} " * (i % 5)) for i in range(300)], "doc_id long, text string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    try:
        token_files.write_token_files(docs, os.path.join(scratch, "tokens"), tokenizer_file())
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    start = 0
    for r in token_files.read_token_files(spark, os.path.join(scratch, "tokens")).orderBy("doc_id").collect():
        assert (r["start"], r["n_tokens"]) == (start, len(r["tokens"]))
        start += r["n_tokens"]


def test_leaks_are_found_inside_long_texts(spark):
    item = " ".join(f"term{i}" for i in range(40))
    texts = [prose(2000, 8) + " " + item.upper().replace(" ", ", ") + " " + prose(2000, 9), prose(3000, 10),
             " ".join(item.split()[:20]), near(item, 1, 2), None, "", item]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, containment double")
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, bench).collect()} == {(0, 1), (3, 1), (6, 1)}
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaks(docs, bench).collect()) == [1, 2, 4, 5]
    assert decontaminate.drop_leaks(docs, bench.filter("false")).count() == len(texts)


def test_shards_move_rows_only_into_the_new_one(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    rows = sharding.assign_shards(docs, weights=(1, 1, 2)).toPandas()
    assert ((rows["shard"] == rows["grown_shard"]) | (rows["grown_shard"] == 3)).all()
    assert np.allclose(rows["shard"].value_counts(normalize=True).sort_index(), [0.25, 0.25, 0.5], atol=0.02)
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>" + "é" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", "x" * 600_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(frame, "file://" + scratch)
    rows = {r["page_id"]: r for r in warc.read_archives(index, "file://" + scratch).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        r, payload = rows[page_id], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if page_id == 2 else ("response", None))
        assert r["payload"] is None if page_id == 2 else r["payload"] == payload


def test_toxicity_on_held_out_texts(spark):
    # Insults are placed in made-up prose to give the labels something to show.
    rows = [(i, prose(60, i) + (f" you {random.Random(i).choice(['grumpf', 'idiot'])}" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).toPandas().set_index("doc_id")
    held = scored[scored["held_out"] & (scored.index < 900)]
    assert len(held) > 50 and (held["predicted"] == (held.index % 4 == 0)).all()
    assert scored.loc[[900, 901], "predicted"].tolist() == [0, 0]
    assert toxicity.score_toxicity(docs, labels.filter("false")).count() == len(scored)


def test_likely_texts_score_above_shuffled_words(spark):
    phrase = "the small boat left the quiet harbour before the morning light came over the hills"
    jumbled = " ".join(sorted(phrase.split(), key=lambda w: w[::-1]))
    texts = [" ".join([phrase] * 40)] * 150 + [phrase, jumbled, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pseudo_likelihood.score_documents(docs).collect()}
    assert rows[150]["score"] > rows[151]["score"]
    assert (rows[152]["n_words"], rows[152]["log_likelihood"], rows[153]["score"]) == (0, 0.0, None)


def test_rare_words_are_less_likely_than_frequent_ones(spark):
    frequent, rare = [f"often{i}" for i in range(3840)], [f"once{i}" for i in range(25_000)]
    texts = [" ".join(random.Random(i).sample(frequent, k=3840)) for i in range(4)]
    texts += [" ".join(rare[i:i + 20]) for i in range(0, len(rare), 20)] + [" ".join(frequent[:20]), ""]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    rows = pseudo_likelihood.score_documents(docs).toPandas()
    short = rows[rows["n_words"] == 20]["score"].sort_values()
    assert len(rows) == len(texts) and len(short) == 1251
    # A rare word occurs once among about 40,000, a frequent one five times.
    assert short.iloc[:-1].max() < short.iloc[-1] - 1 and abs(short.iloc[:-1].mean() + np.log(40_380)) < 0.7


def test_kept_chunks_are_bounded_in_bytes():
    """A few long chunks weigh as much as many short ones; dropping them changes no ids."""
    from keelson.llm.chunk_encoding import ChunkEncoder
    from keelson.llm.wordpieces import tokenizer_file

    small, large = ChunkEncoder(tokenizer_file(), max_bytes=5_000), ChunkEncoder(tokenizer_file())
    for i in range(40):
        text = " ".join(f"word{i * j % 97}" for j in range(300)) + " " + "a" * (i * 200)
        assert small.encode(text) == large.encode(text)
        assert sum(len(data) + sum(len(part or b"") for part in made) for data, made in small.chunks.items()) <= 5_000
    assert len(large.chunks) > len(small.chunks) > 0


def test_keys_shared_by_the_very_same_sets_count_once(spark):
    shared = [(key, owner) for key, owners in {1: "ab", 2: "ab", 3: "abc", 4: "bc", 5: "abc"}.items() for owner in owners]
    rows = spark.createDataFrame([(key, ord(owner)) for key, owner in shared], "key long, set_id long")
    assert sorted({r["key"] for r in similar_sets._without_repeats(rows).collect()}) == [1, 3, 4]


def test_the_outline_of_a_group_hides_no_similar_set(spark):
    """Groups of two sets, made up of random shingles: one like the set compared with them, or none."""
    pick = np.random.default_rng(3)

    def about(shingles):
        return (len(shingles), *map(int, similar_sets._sketch(shingles)))

    rows = []
    for i in range(40):
        one, other = pick.integers(0, 2**63, (2, 60)).astype("u8")
        like = np.append(one[:57], other[:2]) if i % 2 else other[:58]
        rows += [(i, about(one), about(like)), (i, about(one), about(other))]
    fields = "struct<n_shingles: long, " + ", ".join(f"{s}: long" for s in similar_sets.SKETCH) + ">"
    groups = spark.createDataFrame(rows, f"i int, one {fields}, about {fields}").groupBy("i", "one").agg(*similar_sets._outline())
    kept = {r["i"] for r in groups.filter(similar_sets._may_match_any("one", 80)).collect()}
    assert kept >= set(range(1, 40, 2)) and len(kept) < 30


def test_groups_that_share_many_keys_meet_once_and_not_in_every_key(spark):
    """40 keys, each of which most of 24 documents have; documents 0 to 5 are one group, the others are alone.

    Documents 24 and 25 share keys with others, but none with each other.
    """
    pick = np.random.default_rng(5)
    keys = {i: set(map(int, np.flatnonzero(pick.random(40) < 0.8))) for i in range(24)} | {24: {0, 1}, 25: {2, 3}}
    group = {i: max(i, 5) for i in keys}
    about = (9, *[0] * len(similar_sets.SKETCH))
    fields = "struct<n_shingles: long, " + ", ".join(f"{s}: long" for s in similar_sets.SKETCH) + ">"
    known = spark.createDataFrame([(k, i, about, group[i]) for i in keys for k in keys[i]],
                                  f"key long, member long, about {fields}, component long")
    rows = [(r["one"], r["component"]) for r in similar_sets._groups_met(known, similar_sets._split_keys(known), 80).collect()]
    met = set(rows)
    for a in keys:
        for b in range(a):
            if group[a] != group[b] and keys[a] & keys[b]:
                assert (a, group[b]) in met or (b, group[a]) in met
    assert all(group[one] != c and any(keys[one] & keys[i] for i in keys if group[i] == c) for one, c in met)
    assert len(rows) < 4 * len(met)


def test_variants_of_one_text_meet_at_it_and_leave_few_comparisons(spark):
    """Made-up sets of 900 shingles: document 0 and 40 variants that lack 15 in 100 of its shingles and have others instead.

    No two are similar enough, except 39 and 40. All have the keys of document 0 but for some that vary.
    """
    pick = np.random.default_rng(7)
    text = pick.integers(0, 2**63, 900).astype("u8")
    sets = [text, *[np.where(pick.random(900) < 0.15, pick.integers(0, 2**63, 900).astype("u8"), text) for _ in range(39)]]
    sets.append(sets[39][20:])
    keys = [set(range(30)), *[set(map(int, np.flatnonzero(pick.random(30) < 0.7))) for _ in range(39)]]
    keys.append(keys[39])
    fields = "struct<n_shingles: long, " + ", ".join(f"{s}: long" for s in similar_sets.SKETCH) + ">"
    known = spark.createDataFrame(
        [(k, i, (len(s), *map(int, similar_sets._sketch(s))), i) for i, s in enumerate(sets) for k in keys[i]],
        f"key long, member long, about {fields}, component long")
    split = similar_sets._split_keys(known)
    assert {(r["key"], r["hub"]) for r in split.collect()} == {(k, 0) for k in range(30)}
    rows = [(r["one"], r["component"]) for r in similar_sets._groups_met(known, split, 80).collect()]
    assert {(39, 40), (40, 39)} & set(rows)
    assert len(rows) < 2 * len(sets)
