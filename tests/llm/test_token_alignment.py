"""Token alignment against a plain version that encodes whole texts and compares byte offsets."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from keelson.llm import token_alignment
from keelson.llm.wordpieces import tokenizer_file

FILES = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")

#: Made-up texts with odd spacing, marks, scripts and special tokens' names.
TEXTS = [
    None, "", " ", "  ", "x ", "x  ", " x", "\n", "a\n b", "a\n  b", "a\n \n b", "a \n b\t   c", "don't stop,  won't!",
    "The river runs   past the old mill, and the miller's daughter sings.", "The river runs past the old mill.",
    "<|endoftext|> <s> </s> <0x0A> <unk>", "price: 12,500.75 EUR (incl. 19% VAT)", "straße über Ärger ① ﬁ 漢字かな交じり文 😀👍🏽",
    "has a ▁ mark", "nul \x00 and \x1c\x1f and \x85 here", "x" * 700, "漢字" * 90, "ab " * 300,
    "internationalisation antidisestablishmentarianism counterrevolutionaries " * 12 + "▁" + " tail" * 40,
    "unbelievable mischaracterisations\r\n\r\n  of hyperparameterised tokenisers;\t\tindeed " * 14,
]


def plain(texts):
    """Rows by the definition: whole texts, end offsets, groups, then counts over all documents."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def bytes_of_b(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    documents = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        data_a = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        data_b = [bytes_of_b(i) for i in b]
        if b"".join(data_a) != b"".join(data_b) or b"".join(data_a) != (" " + (text or "")).encode():
            a, b, data_a, data_b = [], [], [], []
        groups, ends_a, ends_b = defaultdict(lambda: ([], [])), [], []
        for out, data in ((ends_a, data_a), (ends_b, data_b)):
            for d in data:
                out.append((out[-1] if out else 0) + len(d))
        shared = sorted(set(ends_a) & set(ends_b))
        for side, ids, ends in ((0, a, ends_a), (1, b, ends_b)):
            for i, e in zip(ids, ends):
                groups[next(s for s in shared if s >= e)][side].append(i)
        documents.append((a, b, [groups[s] for s in shared]))
    links = [[(i, j) for a, b in groups for i in a for j in b] for _, _, groups in documents]
    count = Counter(pair for some in links for pair in set(some))
    most = {}
    for (i, _), n in count.items():
        most[i] = max(n, most.get(i, 0))
    return [(
        len(a), len(b), len(groups), len(some), sum(count[p] == most[p[0]] for p in some), sum(count[p] for p in some),
        hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest()
        if a else "") for (a, b, groups), some in zip(documents, links)]


@pytest.mark.parametrize("size, fan_in, broadcast", [(32_768, 16, 1_000_000), (40, 2, 20), (7, 3, 1)])
def test_alignment_equals_plain_offsets(spark, size, fan_in, broadcast):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    rows = token_alignment.score_alignment(docs.repartition(3), FILES, size, fan_in, broadcast).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain(TEXTS)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (2, None)], "doc_id long, text string")
    rows = token_alignment.score_alignment(docs, FILES).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "2", "None"]
    assert {r["count_sum"] for r in rows if r["doc_id"] != 2} == {2 * 3}
    assert token_alignment.score_alignment(docs.filter("false"), FILES).count() == 0


def test_ranges_cover_a_text_once_and_spare_long_units():
    parts = token_alignment.units("some words here " + "x" * 100 + " and more of them")
    data = "".join(parts).encode()
    pieces = list(token_alignment.byte_ranges(parts, 10))
    assert b"".join("".join(p).encode()[start:end] for p, start, end in pieces) == data
    assert max(end - start for _, start, end in pieces) >= 100
