"""Compresses vectors to short codes by product quantisation.

A vector is cut into parts, and each part is coded by the number of the nearest
entry in the codebook of its position.  A geometric near-neighbour access tree
(Brin, "Near Neighbor Search in Large Metric Spaces", VLDB 1995) over the
entries finds that entry: split points know the least and greatest distance
to the entries below each child, so a part's distances to them rule out whole
subtrees.  Only strictly farther subtrees go, bounds are rounded outwards, and
candidates are compared by whole-number squared distances, ties to the lower
number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split points of a node, and the number of entries that make a leaf.
SPLITS, LEAF = 8, 16
#: Whole numbers that doubles hold exactly end here; larger ones are kept as Python integers.
_EXACT = 2.0 ** 53
_LARGEST = 2 ** 63 - 1
_ROUNDING = 1e-9


def _exact(vectors: np.ndarray, largest: float) -> np.ndarray:
    """``vectors`` in a type whose squared distances are whole numbers without rounding."""
    return vectors.astype(np.float64 if 4.0 * vectors.shape[1] * largest ** 2 < _EXACT else object)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)[None, :]


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


class EntryTree:
    """The entries of one codebook, or those below one child, in ascending order of their numbers."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        splits = len(entries) if len(entries) <= LEAF else SPLITS
        # Spread over the list: the first entries may resemble each other.
        chosen = np.unique(np.linspace(0, len(entries) - 1, splits).astype(int))
        self.numbers, self.points = numbers[chosen], entries[chosen]
        self.children, low, high = [], [], []
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        if not len(rest):
            return
        squares = _squares(entries[rest], self.points)
        nearest = squares.argmin(axis=1)
        for i in range(len(chosen)):
            below = nearest == i
            if below.any():
                distances = _root(squares[below])
                low.append(distances.min(axis=0) * (1 - _ROUNDING))
                high.append(distances.max(axis=0) * (1 + _ROUNDING))
                self.children.append((i, EntryTree(entries[rest[below]], numbers[rest[below]])))
        self.low, self.high = np.array(low), np.array(high)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part the nearest entry's number and squared distance."""
        best = np.full(len(parts), -1), np.full(len(parts), np.inf).astype(parts.dtype)
        self._visit(parts, np.arange(len(parts)), *best)
        return best

    def _visit(self, parts: np.ndarray, rows: np.ndarray, number: np.ndarray, square: np.ndarray) -> None:
        squares = _squares(parts[rows], self.points)
        at = squares.argmin(axis=1)
        found, new = squares[np.arange(len(rows)), at], self.numbers[at]
        better = (found < square[rows]) | ((found == square[rows]) & (new < number[rows]))
        square[rows[better]], number[rows[better]] = found[better], new[better]
        distances = _root(squares)
        # The child of the nearest split point first: it shortens the reach for the others.
        for near in (True, False):
            for c, (split, child) in enumerate(self.children):
                asked = np.flatnonzero((at == split) == near)
                reach = _root(square[rows[asked]])[:, None] * (1 + _ROUNDING)
                own = distances[asked]
                outside = (own * (1 - _ROUNDING) - reach > self.high[c]) | (own * (1 + _ROUNDING) + reach < self.low[c])
                asked = asked[~outside.any(axis=1)]
                if len(asked):
                    child._visit(parts, rows[asked], number, square)


def _coded(column: pa.ListArray, books: list[np.ndarray],
           trees: dict[type, list[EntryTree]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(parts, entry numbers, squared distances) of each part position."""
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    largest = max(float(np.abs(v.astype(np.float64)).max(initial=0)) for v in (vectors, *books))
    vectors = _exact(vectors, largest)
    if vectors.dtype.type not in trees:
        trees[vectors.dtype.type] = [EntryTree(book.astype(vectors.dtype)) for book in books]
    for parts, tree in zip(np.array_split(vectors, len(books), axis=1), trees[vectors.dtype.type]):
        yield parts, *tree.nearest(parts)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One array of entries for each part position, fitted by k-means on whole numbers.

    ``vectors`` has ``vec_id`` and ``vector`` (array of longs, all of one size).  The
    first entries are the parts of the smallest ids; each round replaces an
    entry by the floor of its parts' mean, and an unused one stays.  Only the
    sums of each entry come to the driver, however many vectors there are.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    books = np.array_split(np.array([row.vector for row in first], np.int64), parts, axis=1)
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(_sums(books), "part int, entry int, place int, n long, total decimal(38,0)")
                .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
        books = [book.copy() for book in books]
        for row in sums:
            books[row.part][row.entry, row.place] = int(row.total) // row.n
    return books


def _sums(books: list[np.ndarray]):
    """Sums and counts of the parts nearest to each entry, one row per component and task."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {}
        counts = [np.zeros(len(book), np.int64) for book in books]
        totals = [np.zeros(book.shape, object) for book in books]
        for batch in batches:
            if not len(batch):
                continue
            for i, (parts, numbers, _) in enumerate(_coded(batch["vector"], books, trees)):
                # Sums of one batch stay exact in the parts' own type.
                order = np.argsort(numbers, kind="stable")
                used, starts = np.unique(numbers[order], return_index=True)
                totals[i][used] += np.add.reduceat(parts[order], starts, axis=0).astype(object)
                counts[i] += np.bincount(numbers, minlength=len(counts[i]))
        for i, (count, total) in enumerate(zip(counts, totals)):
            used = np.flatnonzero(count)
            if len(used):
                size = total.shape[1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(used) * size, i, np.int32)), pa.array(np.repeat(used, size).astype(np.int32)),
                    pa.array(np.tile(np.arange(size, dtype=np.int32), len(used))), pa.array(np.repeat(count[used], size)),
                    pa.array([int(x) for x in total[used].ravel()], pa.decimal128(38, 0))],
                    ["part", "entry", "place", "n", "total"])

    return add


def vector_codes(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in place of ``vector``.

    ``code`` gives the entry of each part as hex digits, two for codebooks of up to
    256 entries; ``error`` is the squared distance summed over the parts, at most the
    greatest long.  Other columns stay, unless they have one of these two names.
    """
    kept = [field for field in vectors.schema if field.name not in ("vector", "code", "error")]
    names = [field.name for field in kept]
    digits = max([2, *(len(f"{len(book) - 1:x}") for book in books)])

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {}
        for batch in batches:
            if not len(batch):
                continue
            numbers, squares = zip(*((n, d) for _, n, d in _coded(batch["vector"], books, trees)))
            error = np.minimum(sum(square.astype(object) for square in squares), _LARGEST)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names),
                 pa.array(["".join(f"{n:0{digits}x}" for n in row) for row in np.stack(numbers, axis=1).tolist()], pa.string()),
                 pa.array([int(e) for e in error], pa.int64())], [*names, "code", "error"])

    schema = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in kept) + "code string, error long"
    return vectors.select(*names, "vector").mapInArrow(code, schema)


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
