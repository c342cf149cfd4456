"""Finds benchmark passages in documents, also when they were lightly edited.

Texts are sequences of words without case and punctuation.  For every item, a
window of the item's size slides over each document.  A CGK random walk
(Chakraborty, Goldenberg and Koucky, STOC 2016) embeds windows and items so
that a few inserted, deleted or replaced words change few of the embedding's
positions; samples of these positions are compared through hash tables.  The
walks are repeated until simulated edits are found at the target rate, and
every window found is verified by its exact edit distance.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Embedding positions that one hash table compares.
SAMPLED = 2
MAX_REPEATS = 64
#: Documents and windows handled together.
DOCS_AT_ONCE = 2000
STARTS_AT_ONCE = 20_000
#: Slots of the table of the items' word pairs, as a power of 2.
PAIR_BITS = 24
#: Item text that one pass over the documents looks for; more items take more passes.
BLOCK_BYTES = 16_000_000
HITS = "doc_id long, item_id long, first_word long, edits int"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def allowed_edits(size: int, share: float) -> int:
    return int(size * share)


def edit_distance(item: list[int], window: list[int], most: int) -> int:
    """Fewest word edits that turn the item into some beginning of the window;
    ``most + 1`` if it takes more."""
    row = list(range(len(window) + 1))
    for i, word in enumerate(item, 1):
        # Places further than `most` off the diagonal can't be part of an answer.
        low, high = max(1, i - most), min(len(window), i + most)
        diagonal, row[low - 1] = row[low - 1], i if low == 1 else most + 1
        for j in range(low, high + 1):
            above = row[j] if j < i + most else most + 1
            diagonal, row[j] = row[j], min(diagonal + (word != window[j - 1]), above + 1, row[j - 1] + 1)
        if min(row[low - 1:high + 1]) > most:
            return most + 1
    return min(row[max(0, len(item) - most):len(item) + most + 1], default=most + 1)


def _run_lengths(text: np.ndarray) -> np.ndarray:
    """For each word, how often it has been repeated up to there without a break."""
    at = np.arange(len(text))
    new = np.append(True, text[1:] != text[:-1])
    return at - np.maximum.accumulate(np.where(new, at, 0)) + 1


class Walks:
    """CGK walks, each with its sampled positions, for windows of ``size`` words.

    At each step a walk writes the word it stands on and moves on by a random
    bit that depends on walk, step and word.
    """

    def __init__(self, size: int, repeats: int = MAX_REPEATS):
        draw = np.random.default_rng(size)
        self._size = size
        self._odd = draw.integers(1, 1 << 62, (repeats, size, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # Early positions of the embedding, as fewer edits come before them.
        ranks = draw.random((repeats, size, 1)).argsort(axis=1)
        self._sampled = ranks < SAMPLED

    def keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each walk and start a hash of the sampled positions; beyond the
        window or the text a walk writes a blank (0)."""
        end = np.minimum(starts + self._size, len(text))
        at = np.tile(starts, (len(self._odd), 1))
        out = np.zeros(at.shape, np.uint64)
        for step in range(self._size):
            word = np.where(at < end, text[np.minimum(at, len(text) - 1)], 0).astype(np.uint64)
            mixed = (out ^ (word + np.uint64(step))) * np.uint64(0x9E3779B97F4A7C15)
            out = np.where(self._sampled[:, step], mixed ^ (mixed >> np.uint64(29)), out)
            at += ((word + np.uint64(977)) * self._odd[:, step] >> np.uint64(63)).astype(np.int64)
        return out


def _edited(item: list[int], edits: int, rng: random.Random) -> list[int]:
    out = list(item)
    for _ in range(edits):
        at, kind = rng.randrange(len(out)), rng.randrange(3)
        out[at:at + (kind != 0)] = [rng.randrange(1 << 40, 1 << 41)] if kind != 1 else []
        out = out or [0]
    return out


def repeats_for(walks: Walks, size: int, edits: int, recall: float, trials: int = 200) -> int:
    """How many of the walks are needed so that a window with so many edits meets
    its item in some table with probability ``recall``, by trial on random texts."""
    rng = random.Random(size)
    items = [[rng.randrange(1, 1 << 40) for _ in range(size)] for _ in range(trials)]
    padded = lambda item: (item + [0] * 2 * size)[:2 * size]
    same = np.array([w for item in items for w in padded(item)], np.int64)
    other = np.array([w for item in items for w in padded(_edited(item, edits, rng))], np.int64)
    starts = np.arange(trials) * 2 * size
    met = np.logical_or.accumulate(walks.keys(same, starts) == walks.keys(other, starts)).mean(axis=1)
    return int(np.argmax(met >= recall)) + 1 if (met >= recall).any() else MAX_REPEATS


class ItemIndex:
    """Benchmark items, ready to be looked up in documents.

    Items are grouped by size, rounded down in steps of an eighth, so that a
    window of one size serves several items by their first words.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], share: float, recall: float):
        self._share, self._number = share, {}
        number = lambda word: self._number.setdefault(word, len(self._number) + 1)
        self.items = [(item_id, list(map(number, words(text)))) for item_id, text in items]
        self._groups = []
        by_size = defaultdict(list)
        for at, (_, item) in enumerate(self.items):
            if item:
                by_size[self._window(len(item))].append(at)
        for size, members in sorted(by_size.items()):
            longest = max(len(self.items[at][1]) for at in members)
            edits = allowed_edits(longest, share)
            walks = Walks(size, repeats_for(Walks(size), size, edits, recall))
            text = np.array([word for at in members for word in self.items[at][1][:size]], np.int64)
            tables = []
            for keys in walks.keys(text, np.arange(len(members)) * size):
                table = defaultdict(list)
                for at, key in zip(members, keys.tolist()):
                    table[key].append(at)
                tables.append((dict(table), np.array(sorted(table), np.uint64)))
            # An edit breaks or pushes out at most two of the window's word pairs.
            self._groups.append((size, size - 1 - 2 * edits, walks, tables))
        self._pairs = np.zeros(1 << PAIR_BITS, bool)
        for _, item in self.items:
            self._pairs[self._pair_slots(np.array(item, np.int64))] = True
        # A word said over and over pairs with itself as often as in some item, not more.
        self._longest_run = max((int(_run_lengths(np.array(item)).max()) for _, item in self.items if item),
                                default=0)

    @staticmethod
    def _pair_slots(text: np.ndarray) -> np.ndarray:
        """A slot for each two neighbouring words; others may share it."""
        return (text[:-1] * 0x9E3779B1 + text[1:]) & ((1 << PAIR_BITS) - 1)

    @staticmethod
    def _window(size: int) -> int:
        window = 1
        while (longer := max(window + 1, window * 9 // 8)) <= size:
            window = longer
        return window

    def numbered(self, text: str | None) -> list[int]:
        """The text's words as numbers; 0 for words that no item has."""
        return [self._number.get(word, 0) for word in words(text)]

    def hits(self, texts: list[list[int]]) -> Iterator[tuple[int, int, int, int]]:
        """(text's position, item_id, first word, edits): for every text and item
        in it the window with the fewest edits, the first one of several."""
        longest = max((size for size, *_ in self._groups), default=0)
        gap = [0] * (2 * longest)
        text = np.array([w for numbers in texts for w in numbers + gap], np.int64)
        begins = np.cumsum([0] + [len(numbers) + len(gap) for numbers in texts])
        paired = self._pairs[self._pair_slots(text)] & (text[:-1] > 0) & (text[1:] > 0)
        paired &= _run_lengths(text)[1:] <= self._longest_run
        known = np.concatenate([[0], np.cumsum(paired)])
        pairs = set()
        for size, shared, walks, tables in self._groups:
            enough = known[size - 1:] - known[:len(known) - size + 1] >= shared
            candidates = np.flatnonzero(enough)
            for i in range(0, len(candidates), STARTS_AT_ONCE):
                starts = candidates[i:i + STARTS_AT_ONCE]
                for (table, keys), found in zip(tables, walks.keys(text, starts)):
                    place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    for j in np.flatnonzero(keys[place] == found).tolist():
                        pairs.update((int(starts[j]), at) for at in table[int(found[j])])
        # The closest match of each text and item.
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for start, at in sorted(pairs):
            item_id, item = self.items[at]
            own = int(np.searchsorted(begins, start, "right")) - 1
            most = allowed_edits(len(item), self._share)
            window = text[start:min(start + len(item) + most, begins[own + 1] - len(gap))].tolist()
            if (Counter(item) & Counter(window)).total() < len(item) - most:
                continue
            edits = edit_distance(item, window, most)
            if edits <= most:
                key = (own, at)
                best[key] = min(best.get(key, (edits, start)), (edits, start))
        for (own, at), (edits, start) in sorted(best.items()):
            yield own, self.items[at][0], start - int(begins[own]), edits


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.15,
                   recall: float = 0.95) -> DataFrame:
    """A row for each document and benchmark item found in it.

    An item is found where at most ``edit_share`` of its words were inserted,
    deleted or replaced; ``first_word`` is the place of the closest match and
    ``edits`` its distance.  ``docs`` needs ``doc_id`` and ``text``,
    ``benchmark`` ``item_id`` and ``text``; null and empty texts match nothing.
    Equal items are all reported, and repeated documents each give their rows.
    Items go to the tasks in blocks of bounded size, with a pass over the
    documents for each block.
    """
    texts = benchmark.selectExpr("cast(item_id as long) item_id", "text").where(F.length("text") > 0)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], HITS)
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        found = found.unionByName(_hits_of(docs, own, edit_share, recall))
    return found


def _hits_of(docs: DataFrame, items: DataFrame, share: float, recall: float) -> DataFrame:
    rows = sorted(map(tuple, items.collect()), key=lambda row: (row[0] is None, row))
    shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows, share, recall))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                hits = list(index.hits([index.numbered(text.as_py()) for text in part["text"]]))
                if hits:
                    own, items_found, first, edits = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(own)), pa.array(items_found, pa.int64()),
                         pa.array(first, pa.int64()), pa.array(edits, pa.int32())],
                        ["doc_id", "item_id", "first_word", "edits"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, HITS)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.15,
                      recall: float = 0.95) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Documents without a doc_id are judged by their text.
    """
    hits = benchmark_hits(docs.withColumn("doc_id", F.xxhash64("doc_id", "text")), benchmark,
                          edit_share, recall)
    marked = hits.select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(marked, F.xxhash64("doc_id", "text") == F.col("_hit"), "left_anti")
