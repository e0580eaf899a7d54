"""Encoding long texts with a public word-level BPE tokenizer, one distinct word at a time.

The tokenizer drops white space and never merges across it, so a text's ids are the ids
of its white-space separated words in a row. Words repeat, so each task encodes a word
once and looks it up afterwards. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from types import ModuleType

DEFAULT_TOKENIZER = "word_bpe_49k.json"

#: Lower-case letters of ASCII and Latin-1: composed, unchanged by lower-casing, one word each.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: A word of letters with ASCII marks before or behind it; no apostrophe (contractions are
#: split differently) and no angle bracket or bar (special tokens hold them).
_MARKED = re.compile(r"([!#-&(-/:;=?@\[-`{}~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#-&(-/:;=?@\[-`{}~]*)")
#: Characters at which Python's split() breaks a text but the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_ASCII_SPACE = re.compile("[ \t-\r]+")


def tokenizer_file(folder: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """The tokenizer's path in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """The white-space separated words of a text, as the tokenizer separates them."""
    return _ASCII_SPACE.split(text) if _SEPARATORS.search(text) else text.split()


def byte_letters() -> dict[int, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the rest follow from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers.

    Holds ``max_words`` words at most, then starts anew.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words = max_words
        self._model = self.tokenizer.model
        self._letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
        if word.isascii() and word.isalpha():
            ids = _packed([t.id for t in self._model.tokenize(word)]) if word.islower() else self[word.lower()]
        elif _PLAIN.fullmatch(word):
            letters = word.encode().decode("latin-1").translate(self._letters)
            ids = _packed([t.id for t in self._model.tokenize(letters)])
        elif (marked := _MARKED.fullmatch(word)) and marked[2].lower() != word:
            ids = b"".join(self[part] for part in (marked[1], marked[2].lower(), marked[3]) if part)
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, split_words(text or "")))


def kept_encoder(path: str) -> WordEncoder:
    """The word encoder of this Python worker, which later tasks find filled.

    Functions travel with each task, so their globals don't outlast it; a module of the worker does.
    """
    state = sys.modules.setdefault("keelson_worker_state", ModuleType("keelson_worker_state"))
    if getattr(state, "tokenizer_path", None) != path:
        state.encoder, state.tokenizer_path = WordEncoder(path), path
    return state.encoder
