"""BPE encoding with reuse of chunks that documents share, and decoding.

Texts are cut where a hash of the last few bytes has a given form. Such cuts depend on
content alone, so a passage that occurs in many documents is cut into the same chunks
wherever it stands, and each task encodes a chunk once. A cut may fall within a word, whose
halves encode differently from the whole. So each join is repaired: the cut word is put
together, over as many chunks as it spans, and encoded again. From the white space on
either side the ids agree exactly with those of the whole text, since the tokenizer never
merges across white space.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelson.llm.tables import bounded_batches, read_table
from keelson.llm.wordpieces import WordEncoder, tokenizer_file

#: The hash covers so many bytes; one position in 2^CHUNK_BITS ends a chunk.
HASHED_BYTES, CHUNK_BITS = 8, 8
#: What a task keeps for reuse: bytes of chunks with their ids, and words. Every core of an executor runs such a task.
MAX_CHUNK_BYTES, MAX_WORDS = 8 << 20, 100_000

_INNER = re.compile(rb"([^ \t-\r]*)([ \t-\r].*[ \t-\r]|[ \t-\r])([^ \t-\r]*)", re.DOTALL)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end, never within a character."""
    cuts: list[int] = []
    if len(data) > HASHED_BYTES:
        window = np.ndarray((len(data) - HASHED_BYTES,), "<u8", data, strides=(1,))
        hit = np.flatnonzero((window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK_BITS) == 0) + HASHED_BYTES
        after = np.frombuffer(data, "u1")[hit]
        cuts = hit[(after & 0xC0) != 0x80].tolist()
    return [*cuts, len(data)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; keeps the last chunks and their ids, ``max_bytes`` at most."""

    def __init__(self, path: str, max_bytes: int = MAX_CHUNK_BYTES):
        self.words = WordEncoder(path, MAX_WORDS)
        self.max_bytes, self.held = max_bytes, 0
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        self.reused = 0

    def _chunk(self, data: bytes) -> tuple[bytes, bytes | None, bytes]:
        """(cut word before, ids of the whole words, cut word behind); ids is None without white space."""
        if known := self.chunks.get(data):
            self.reused += 1
            return known
        if inner := _INNER.fullmatch(data):
            made = inner[1], self.words.encode(inner[2].decode()), inner[3]
        else:
            made = data, None, b""
        size = len(data) + sum(len(part or b"") for part in made)
        if size <= self.max_bytes:
            if self.held + size > self.max_bytes:
                self.chunks.clear()
                self.held = 0
            self.chunks[data] = made
            self.held += size
        return made

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; a null text has none."""
        data, out, seam, start = (text or "").encode(), [], [], 0
        for end in chunk_ends(data):
            before, ids, behind = self._chunk(data[start:end])
            seam.append(before)
            if ids is not None:
                out += self.words.encode(b"".join(seam).decode()), ids
                seam = [behind]
            start = end
        return b"".join([*out, self.words.encode(b"".join(seam).decode())])


class TokenText:
    """Token ids as text: decimal, and decoded. A tokenizer without a decoder joins tokens by spaces."""

    def __init__(self, tokenizer):
        size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.tokenizer = tokenizer
        self.numbers = np.array([str(i) for i in range(size)], object)
        self.tokens = np.array([tokenizer.id_to_token(i) or "" for i in range(size)], object)

    def decimal(self, ids: np.ndarray) -> str:
        return " ".join(self.numbers[ids].tolist())

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, tokens) for each row of ``docs`` (doc_id, text); a null or empty text has no tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], tokens], ["doc_id", "tokens"])

    bounded_batches(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, tokens array<int>")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Encodes each whole text and decodes the ids again. The digests are of the decimal ids
    joined by spaces and of the decoded text in UTF-8. A null text counts as empty; repeated
    rows and null ids give a row each.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        shown = TokenText(encoder.words.tokenizer)
        for batch in batches:
            n, ids_sha, decoded_sha = [], [], []
            for text in batch["text"].to_pylist():
                ids = np.frombuffer(encoder.encode(text), "<u4")
                n.append(len(ids))
                ids_sha.append(hashlib.sha256(shown.decimal(ids).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(shown.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    bounded_batches(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    return round_trip(read_table(spark, folder, "documents"), tokenizer or tokenizer_file())
