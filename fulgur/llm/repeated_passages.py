"""Removes passages that already occur earlier in the corpus.

Every word starts a suffix of its document.  In a suffix tree of all of them,
the inner nodes at a depth of ``window`` words are the word sequences of that
length that repeat, and the leaves below a node say where; neighbouring places
make up the maximal repeats.  The tree is never built whole:

1. Suffixes whose beginnings hold no word group seen twice are pruned, as no inner
   node can be above them.
2. The others are put in the order of the tree's leaves and split where a group
   would outgrow ``GROUP_BYTES``: between short prefixes where few suffixes share them,
   between longer ones where many do, never below a node of ``window`` words.
3. A scan over a group's leaves gives the nodes of its subtree.

A suffix is known by 128 bits: hashes of its first words, of some more and of all
``window`` words, so that their order is that of the tree.  Of the suffixes below one node,
a task sends on only the first; the others are known to be repeats already, so
no group grows with the number of copies in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.llm.tables import stored

#: Words of the groups by which suffixes are pruned; shorter ones are often shared by chance.
GROUP = 14
#: Text whose suffixes make up one group, about.
GROUP_BYTES = 16 << 20
#: Words hashed at once.
PIECE = 1 << 19
_ENTRIES = "part int, value binary, doc binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("value", pa.binary()), ("doc", pa.binary())])
_SUFFIXES = "path long, rest long, doc_id long, start int, repeats int"
_PASSAGES = "doc_id long, start int, length int"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


class _Piece(NamedTuple):
    """The words of some documents, hashed one by one, and all windows in them."""

    single: np.ndarray
    #: Per window its first word's place in ``single``, its document and its start there.
    at: np.ndarray
    doc: np.ndarray
    start: np.ndarray


def _pieces(batch: pa.RecordBatch, window: int) -> Iterator[_Piece]:
    """The batch's documents in pieces of ``PIECE`` words, a longer document on its own."""
    some: list[tuple[int, np.ndarray]] = []
    total = 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        own = words(text.as_py())
        if len(own) < window:
            continue
        some.append((doc_id, np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))))
        total += len(own)
        if total >= PIECE:
            yield _piece(some, window)
            some, total = [], 0
    if some:
        yield _piece(some, window)


def _piece(some: list[tuple[int, np.ndarray]], window: int) -> _Piece:
    lengths = np.array([len(single) for _, single in some])
    windows = lengths - window + 1
    start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return _Piece(np.concatenate([single for _, single in some]), start + np.repeat(np.cumsum(lengths) - lengths, windows),
                  np.repeat(np.array([doc_id for doc_id, _ in some]), windows), start)


def _sequences(single: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, as far as there are so many."""
    if size == 1:
        return single
    half = size // 2
    left = _sequences(single, half)
    right = left if size == 2 * half else _sequences(single, size - half)
    left = left[:max(0, len(single) - size + 1)]
    joined = (left ^ (left >> np.uint64(31))) * _FACTOR + right[half:]
    # Mixed at each step: bare sums would be equal for words in another order.
    return (joined ^ (joined >> np.uint64(32))) * _FACTOR


def _least_groups(piece: _Piece, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the least hash of its word groups, and that group's place.

    Equal windows have equal least groups, at the same distance from their start.
    """
    groups = _sequences(piece.single, min(GROUP, window))
    place = piece.at
    least = groups[place]
    for i in range(1, window - min(GROUP, window) + 1):
        other = groups[piece.at + i]
        place = np.where(other < least, piece.at + i, place)
        least = np.minimum(other, least)
    return least, place


def _leaves(single: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's place in the order of the tree's leaves, as two numbers.

    The first holds 16 bits for a quarter of the window's words, 16 for half of them and
    32 for all; the second has 64 more for all.
    """
    whole = _sequences(single, window)
    count = len(whole)
    quarter, half = (_sequences(single, max(1, window // part))[:count] >> np.uint64(48) for part in (4, 2))
    whole = whole ^ (whole >> np.uint64(32))
    path = quarter << np.uint64(48) | half << np.uint64(32) | whole >> np.uint64(32)
    return path.view(np.int64), _sequences((single ^ (single >> np.uint64(29))) * _FACTOR, window).view(np.int64)


def _parted(value: np.ndarray, doc: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """One row per part with the entries whose value belongs there."""
    part = ((value >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own):
            yield pa.RecordBatch.from_pylist(
                [{"part": int(part[own[0]]), "value": value[own].tobytes(), "doc": doc[own].tobytes()}], _SCHEMA)


def _seen_twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries whose word group has more than one place."""
    rows: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            rows.setdefault(row["part"], []).append(row)
    for own in rows.values():
        value, doc = (np.frombuffer(b"".join(row[name] for row in own), np.int64) for name in ("value", "doc"))
        _, inverse, counts = np.unique(value, return_inverse=True, return_counts=True)
        several = counts[inverse] > 1
        yield pa.RecordBatch.from_arrays([pa.array(doc[several]), pa.array(value[several])], ["doc_id", "value"])


def _runs(doc: np.ndarray, start: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins runs of suffixes, ordered by document and start, that go on where the last one ended."""
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + repeats[:-1]))[:len(doc)])
    return doc[first], start[first], np.add.reduceat(repeats, first) if len(first) else repeats


def _suffix_batch(*columns: np.ndarray) -> pa.RecordBatch:
    names = ("path", "rest", "doc_id", "start", "repeats")
    kinds = (np.int64, np.int64, np.int64, np.int32, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c.astype(kind, copy=False)) for c, kind in zip(columns, kinds)], names)


def _below_one_node(path: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """For leaves in order: whether each shares the node of all words with the one before."""
    return np.append(False, (path[1:] == path[:-1]) & (rest[1:] == rest[:-1]))[:len(path)]


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaves below each inner node except its first, and the repeats known before."""
    last = None
    for batch in batches:
        path, rest, doc, start, repeats = (column.to_numpy() for column in batch.columns)
        leaf = repeats == 0
        again = np.zeros(len(leaf), bool)
        path, rest = path[leaf], rest[leaf]
        below = _below_one_node(path, rest)
        if len(path):
            below[0] = last == (path[0], rest[0])
            last = path[-1], rest[-1]
        again[leaf] = below
        kept = again | ~leaf
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[kept]), pa.array(start[kept]), pa.array(np.maximum(repeats[kept], 1))], ["doc_id", "start", "repeats"])


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Passages of ``window`` words or more whose runs of ``window`` words all start earlier too:
    in a document with a smaller ``doc_id``, or before in the same one.

    Returns ``doc_id``, ``start`` and ``length``, in words; a long passage may come as several
    that overlap.  ``docs`` has a long ``doc_id`` and a ``text``; rows of one doc_id count once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for piece in _pieces(batch, window):
                least, place = _least_groups(piece, window)
                # Neighbouring windows mostly share their least group.
                new = np.append(True, place[1:] != place[:-1])
                entries.append((least[new], piece.doc[new]))
            yield from _parted(*map(np.concatenate, zip(*entries)), parts)

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.unique(batch["shared"].flatten().to_numpy()).view(np.uint64)
            entries = []
            for piece in _pieces(batch, window):
                kept = np.isin(_least_groups(piece, window)[0], shared)
                at = piece.at[kept]
                entries.append((*(column[at] for column in _leaves(piece.single, window)), piece.doc[kept], piece.start[kept]))
            if not entries:
                continue
            path, rest, doc, start = map(np.concatenate, zip(*entries))
            order = np.lexsort((start, doc, rest, path))
            again = _below_one_node(path[order], rest[order])
            first, later = order[~again], order[again]
            yield _suffix_batch(path[first], rest[first], doc[first], start[first], np.zeros(len(first)))
            later = later[np.lexsort((start[later], doc[later]))]
            doc, start, repeats = _runs(doc[later], start[later], np.ones(len(later), np.int64))
            # Known repeats need no group: their path only deals them out evenly.
            yield _suffix_batch((doc.astype(np.uint64) * _FACTOR).view(np.int64), start, doc, start, repeats)

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, repeats = _runs(*(column.to_numpy() for column in batch.columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start), pa.array((repeats + window - 1).astype(np.int32))], ["doc_id", "start", "length"])

    shared = (docs.mapInArrow(groups, _ENTRIES).repartition(parts, "part")
              .mapInArrow(_seen_twice, "doc_id long, value long")
              .groupBy("doc_id").agg(F.collect_list("value").alias("shared")))
    suspects = stored(docs.join(shared, "doc_id").dropDuplicates(["doc_id"]), "shared-word-groups")
    size = suspects.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (suspects.mapInArrow(suffixes, _SUFFIXES)
            .repartitionByRange(1 + size // GROUP_BYTES, "path", "rest")
            .sortWithinPartitions("path", "rest", "doc_id", "start")
            .mapInArrow(_subtrees, "doc_id long, start int, repeats int")
            .repartition("doc_id").sortWithinPartitions("doc_id", "start")
            .mapInArrow(passages, _PASSAGES))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drops every word in a run of ``window`` words that also starts earlier:
    in a document with a smaller ``doc_id``, or before in the same one.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by spaces) and ``text``: these words where some were removed,
    else null.  Runs are compared in the input, not in what is left.  ``docs``
    needs one ``text`` for each ``doc_id``; rows without a doc_id are left out.  A
    document delivered several times is searched once, and each of its rows gets
    the same result.  A null text has no words.
    """
    docs = docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "passages"))):
                own, left, end = words(text), [], 0
                for start, length in sorted((p["start"], p["length"]) for p in found or ()):
                    left += own[end:start]
                    end = max(end, start + length)
                left += own[end:]
                removed = len(own) - len(left)
                digest = hashlib.sha256(b" ".join(left)).hexdigest()
                rows.append((doc_id, len(own), removed, digest, b" ".join(left).decode("utf-8", "replace") if removed else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_sha256", pa.string()), ("text", pa.string())])
    found = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("passages"))
    return (docs.join(found, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"))
