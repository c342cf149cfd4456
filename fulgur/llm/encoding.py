"""Token ids of whole texts, computed once per distinct chunk between spaces.

A tokenizer never joins a word with the word before it, so a text may be cut
before a space and its parts encoded on their own.  Corpora repeat most of
their words, which makes a per-process table of known chunks several times
faster than encoding every text anew; the ids are the same.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Chunks remembered per process (about 200 bytes each); a full table starts anew.
KNOWN_CHUNKS = 1_500_000
# A space inside a longer run of white space: such texts are encoded in one piece.
_INSIDE_WHITE_SPACE = re.compile(r"\s (?:\s|\Z)")


# Runs of letters and of other characters are encoded on their own, unless a
# contraction, an accent or white space, that before the chunk included, could join them.
_RUNS = regex.compile(r"\p{L}+|\P{L}+")
_JOINED = regex.compile(r"'|\p{M}|\s\s")
_ASCII_RUNS = re.compile(r"[A-Za-z]+|[^A-Za-z]+")
_ASCII_JOINED = re.compile(r"'|\s\s")
# Capitals that Python and tokenizers turn into different small letters.
_OWN_CASE_RULES = re.compile("[\u0130\u03a3]")
# Letters that no Unicode normal form or lower-casing takes apart; a run of them is one word of the model.
_LATIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers spell bytes: printable ones as themselves, the
    others, in order, as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _spelled(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)


class _Chunks(dict):
    """Chunk -> its ids as little-endian 32-bit integers, encoded when first asked for.

    ``inner`` has the chunks that follow no space; this table's own do if it is given.
    """

    def __init__(self, tokenizer: Tokenizer, inner: _Chunks | None = None):
        super().__init__()
        self._tokenizer, self._before = tokenizer, "" if inner is None else " "
        self._inner = self if inner is None else inner
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self._ignores_case = ids("A") == ids("a")
        # Asking the model itself skips the steps that find words and their places in the text.
        model, before = tokenizer.model, self._before.translate(_BYTE_LETTERS)
        self._word_ids = lambda word: [token.id for token in model.tokenize(before + _spelled(word))]
        self._is_byte_level = all(self._word_ids(word) == ids(self._before + word)
                                  for word in ("the", "international", "qzxjkv", "\u00e9t\u00e9"))

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        is_ascii = chunk.isascii()
        is_word = chunk.isalpha() and (is_ascii or _LATIN_WORD.fullmatch(chunk) is not None)
        if is_word or self._before and chunk[:1].isspace():
            runs = ()
        elif is_ascii:
            runs = () if _ASCII_JOINED.search(chunk) else _ASCII_RUNS.findall(chunk)
        else:
            runs = () if _JOINED.search(chunk) else _RUNS.findall(chunk)
        if len(runs) > 1:
            out = self[runs[0]] + b"".join(map(self._inner.__getitem__, runs[1:]))
        elif self._ignores_case and not _OWN_CASE_RULES.search(chunk) and chunk != (lower := chunk.lower()):
            out = self[lower]
        elif is_word and self._is_byte_level:
            out = array("I", self._word_ids(chunk)).tobytes()
        else:
            ids = self._tokenizer.encode(self._before + chunk, add_special_tokens=False).ids
            out = array("I", ids).tobytes()
        self[chunk] = out
        return out


class TextEncoder:
    """Encodes whole texts with a tokenizer file of the ``tokenizers`` library.

    ``encode(text)`` equals ``tokenizer.encode(text, add_special_tokens=False).ids``
    as little-endian unsigned 32-bit integers, with the id of a special token
    where a text spells one.  A null text has no ids.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        # Texts that may spell a special token are encoded in one piece.
        self._special = {token.content[:2] for token in tokenizer.get_added_tokens_decoder().values()}
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self._tokenizer = tokenizer
        self._marks_spaces = ids("a a")[-1:] != ids("a")
        self._first = _Chunks(tokenizer)
        self._later = _Chunks(tokenizer, self._first) if self._marks_spaces else self._first

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._marks_spaces and _INSIDE_WHITE_SPACE.search(text) or any(start in text for start in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *later = text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, later))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process; tasks that share a Python worker share it."""
    return TextEncoder(path)
