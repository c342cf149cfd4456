"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree over its pre-tokens, the pieces that a
byte-level tokenizer never merges across; each node sums characters and tokens
of its part.  An edit splits and counts only the pieces it touches, one before
them and as many after them as it takes until the old borders hold again, and
updates the sums above.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: How byte-level tokenizers of this family split texts into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A piece's end depends on at most this many characters after it.
_LOOKAHEAD = 2
KNOWN_PIECES = 1_000_000
COUNTS = "doc_id long, n_tokens long, n_edits int, n_tokens_edited long, n_pieces long, n_pieces_counted long"


class Edit(NamedTuple):
    """Replace ``removed`` characters from ``start`` on by ``added``."""

    start: int
    removed: int
    added: str


class PieceCounts(dict):
    """Pre-token -> its number of tokens, computed when first asked for."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = True

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        count = self[piece] = len(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        return count


class TokenTree:
    """The pre-tokens of a text under a segment tree of character and token sums.

    A leaf holds one piece at first and the pieces of a whole edited region
    later; leaves that a region swallowed are empty.
    """

    def __init__(self, pieces: list[str], counts: PieceCounts):
        self._counts, self._leaves = counts, pieces or [""]
        self._base = 1 << (len(self._leaves) - 1).bit_length()
        padding = [0] * (self._base - len(self._leaves))
        self._chars = array("q", [0] * self._base + [len(p) for p in self._leaves] + padding)
        self._tokens = array("q", [0] * self._base + [counts[p] if p else 0 for p in self._leaves] + padding)
        for sums in (self._chars, self._tokens):
            for node in range(self._base - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        #: Pieces counted for edits so far.
        self.recounted = 0

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf with the character at ``place`` (the last one, if none) and where it starts."""
        node, start = 1, 0
        while node < self._base:
            node *= 2
            if place - start >= self._chars[node] and self._chars[node + 1]:
                start, node = start + self._chars[node], node + 1
        return min(node - self._base, len(self._leaves) - 1), start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self._leaves[leaf] = text
        node = leaf + self._base
        by_chars, by_tokens = len(text) - self._chars[node], tokens - self._tokens[node]
        while node and (by_chars or by_tokens):
            self._chars[node] += by_chars
            self._tokens[node] += by_tokens
            node //= 2

    def apply(self, edit: Edit) -> None:
        """Applies one edit; its places count in the text as it is now."""
        size = self._chars[1]
        start = max(0, min(edit.start, size))
        stop = max(start, min(start + edit.removed, size))
        first, begin = self._leaf_at(max(0, start - _LOOKAHEAD))
        last, last_begin = self._leaf_at(stop)
        last, last_begin = max((last, last_begin), (first, begin))
        end = last_begin + len(self._leaves[last])
        old = "".join(self._leaves[first:last + 1])
        region = old[:start - begin] + edit.added + old[stop - begin:]
        while True:
            after, following = "", last + 1
            while len(after) < _LOOKAHEAD and following < len(self._leaves):
                after, following = after + self._leaves[following], following + 1
            pieces, length = [], 0
            for match in PRE_TOKEN.finditer(region + after):
                if length >= len(region):
                    break
                pieces.append(match.group())
                length = match.end()
            self.recounted += len(pieces)
            if length == len(region):
                break
            # A piece now reaches over the old border: take in what follows.
            region, last = region + after, following - 1
        self._set(first, region, sum(self._counts[piece] for piece in pieces))
        for leaf in range(first + 1, last + 1):
            if self._leaves[leaf]:
                self._set(leaf, "", 0)


_PRIVATE = re.compile(r"[^\s@]+@[^\s@]+\.\w+|\+?\d[\d ().-]{5,}\d")
_SAID_OVER = re.compile(r"(?<!\S)(\S+)(?: \1)+(?!\S)")


def cleaning_edits(text: str) -> list[Edit]:
    """Edits that mask mail addresses and long numbers and leave one of a word
    said over and over; from the end on, so that no edit moves another."""
    edits = [Edit(m.start(), m.end() - m.start(), "[private]") for m in _PRIVATE.finditer(text)]
    masked = [(e.start, e.start + e.removed) for e in edits]
    for m in _SAID_OVER.finditer(text):
        if not any(a < m.end() and m.end(1) < b for a, b in masked):
            edits.append(Edit(m.end(1), m.end() - m.end(1), ""))
    return sorted(edits, reverse=True)


def edited_token_counts(docs: DataFrame, tokenizer_path: str,
                        edits_of: Callable[[str], Iterable[Edit]] = cleaning_edits) -> DataFrame:
    """Each document's token count before and after its edits.

    ``docs`` needs ``doc_id`` and ``text``; every row gives a row.
    ``edits_of`` lists a text's edits in the order they are made.
    ``n_pieces`` is the number of pre-tokens, ``n_pieces_counted`` how many were
    counted for the edits.  A null text counts as empty.
    """
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    names = [column.split()[0] for column in COUNTS.split(", ")]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                pieces, edits = PRE_TOKEN.findall(text), list(edits_of(text))
                if edits:
                    tree = TokenTree(pieces, counts)
                    before, n_pieces = tree.n_tokens, len(pieces)
                    for edit in edits:
                        tree.apply(edit)
                    rows.append((doc_id, before, len(edits), tree.n_tokens, n_pieces, tree.recounted))
                else:
                    total = sum(map(counts.__getitem__, pieces))
                    rows.append((doc_id, total, 0, total, len(pieces), 0))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, COUNTS)
