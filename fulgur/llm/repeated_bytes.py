"""Finds long repeats of bytes by common-prefix interval trees of suffix arrays.

An enhanced suffix array lists suffixes in order, with the length of the prefix
that neighbours share.  Scanning it with a stack gives its intervals: all places of
each string that repeats (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees
with enhanced suffix arrays", JDA 2004).  If the bytes before these places
differ too, the repeat is maximal.

The array of a whole corpus would be many times its size, so it is made in
memory-sized groups that hold only what can repeat.  A string of ``size`` bytes is
filed under the least hash of the shorter strings in it (winnowing: Schleimer,
Wilkerson and Aiken, SIGMOD 2003).  Equal strings have equal least hashes, so
strings whose hash is met once are left out, and those of one hash form a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A hash met more often than this is too common for one group: its strings are filed one by one.
COMMON = 10_000
#: Bytes hashed at once.
PIECE = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MET = "doc_id long, least long, times int"
_FILED = "key long, doc_id long, start int, strings int, bytes binary, source_doc long, source_start int"
_REPEATS = "doc_id long, start int, length int, source_doc long, source_start int"


def _hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each byte on, as far as there are so many."""
    part = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * _FACTOR
    out, done, width = None, 0, 1
    while True:
        part ^= part >> np.uint64(32)
        if size & width:
            if out is None:
                out = part
            else:
                count = max(0, len(text) - done - width + 1)
                out = out[:count] * _FACTOR + part[done:done + count]
                out ^= out >> np.uint64(29)
            done += width
        if done == size:
            return out[:max(0, len(text) - size + 1)]
        part = part[:-width] * _FACTOR + part[width:]
        width *= 2


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` values in a row."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - span + width], values[span - width:]) if width < span else values


def _pieces(doc_ids: list[int], texts: list[bytes | None], size: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(doc_id, offset, bytes) in lists of about ``PIECE`` bytes; neighbours of a text share the strings' overlap."""
    some, total = [], 0
    for doc_id, text in zip(doc_ids, texts):
        for offset in range(0, len(text or b"") - size + 1, PIECE):
            some.append((doc_id, offset, text[offset:offset + PIECE + size - 1]))
            total += len(some[-1][2])
            if total >= PIECE:
                yield some
                some, total = [], 0
    if some:
        yield some


def _runs(pieces: list[tuple[int, int, bytes]], size: int) -> tuple[np.ndarray, ...]:
    """(doc_id, start, strings, least hash, times): runs of neighbouring strings with one least hash.

    ``times`` is 2 where strings of a run can equal each other, as in periodic texts.
    """
    inner = max(1, size // 3)
    span = size - inner + 1
    doc_ids, offsets, texts = zip(*pieces)
    # 48 bits tell enough strings apart, and there is a row for each run.
    hashes = _hashes(b"".join(texts), inner) >> np.uint64(16)
    least = _least(hashes, span)
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths) - lengths
    # Strings from here to the next piece would cross into it.
    crossing = starts + lengths - size + 1
    new = np.append(True, least[1:] != least[:-1])
    new[starts] = new[crossing[:-1]] = True
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(least))
    # No run is longer than the strings around one place of its hash.
    for i in np.flatnonzero(ends - begins > span).tolist():
        new[begins[i]:ends[i]:span] = True
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(least))
    at_start = np.append(np.flatnonzero(hashes[:len(least)] == least), len(hashes) + size)
    at_end = np.append(-1, np.flatnonzero(hashes[span - 1:] == least))
    first = at_start[np.searchsorted(at_start, begins)]
    last = at_end[np.searchsorted(at_end, ends - 1, "right") - 1]
    twice = (first < ends) & (last >= begins) & (first != last + span - 1)
    piece = np.searchsorted(starts, begins, "right") - 1
    own = begins < crossing[piece]
    piece = piece[own]
    return (np.array(doc_ids, np.int64)[piece], (begins[own] - starts[piece] + np.array(offsets)[piece]).astype(np.int32),
            (ends - begins)[own].astype(np.int32), least[begins[own]].view(np.int64), 1 + twice[own].astype(np.int32))


def _again(runs: tuple[np.ndarray, ...], several: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """(doc_id, start, strings, least hash, common) of the runs whose hash is in ``several``.

    ``several`` is in order and holds twice each hash, plus 1 for a common one.
    """
    *places, least, _ = runs
    at = np.minimum(np.searchsorted(several, 2 * least), len(several) - 1)
    again = several[at] >> 1 == least
    return zip(*(column[again].tolist() for column in (*places, least)), (several[at[again]] & 1 == 1).tolist())


def _intervals(shared: np.ndarray, order: np.ndarray, size: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """(first, last, length, members): the intervals whose suffixes share ``size`` bytes or more.

    ``shared[i]`` is the length of the prefix that suffixes i and i + 1 share.  The members
    are the least ``order`` of each interval directly below and of each suffix in none.
    """
    stack: list[tuple[int, int, list[int]]] = []
    for i, (length, member) in enumerate(zip([*shared.tolist(), 0], order.tolist())):
        first = i
        while stack and stack[-1][1] > length:
            first, longer, members = stack.pop()
            members.append(member)
            yield first, i, longer, members
            member = min(members)
        if stack and stack[-1][1] == length:
            stack[-1][2].append(member)
        elif length >= size:
            stack.append((first, length, [member]))


def maximal_repeats(texts: list[bytes], strings: list[int], size: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """(places, length) of each maximal repeat of ``size`` bytes or more in some texts.

    A place is a text's number and a position in it; repeats start at one of the
    first ``strings`` positions of a text.  Places that share a longer repeat as well are
    all listed there, and here by the first of them, so the list of all repeats
    grows with the texts only.  What stands before a text is unknown and counts as
    different from everything.
    """
    joined = b"".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    begins = ends - [len(text) for text in texts]
    number = np.repeat(np.arange(len(texts)), strings)
    position = np.arange(len(number)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = begins[number] + position
    # Only strings whose hash comes again can repeat.
    _, inverse, counts = np.unique(_hashes(joined, size)[start], return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[inverse] > 1)
    if not len(again):
        return
    suffixes = sorted((joined[a:b], i) for i, a, b in zip(again.tolist(), start[again].tolist(), ends[number[again]].tolist()))
    order = np.array([i for _, i in suffixes])
    lengths = np.array([len(suffix) for suffix, _ in suffixes])
    longest = int(lengths.max())
    padded = np.frombuffer(b"".join(suffix.ljust(longest, b"\0") for suffix, _ in suffixes), np.uint8).reshape(len(order), -1)
    differ = np.column_stack([padded[1:] != padded[:-1], np.ones(len(order) - 1, bool)]).argmax(axis=1)
    shared = np.minimum(differ, np.minimum(lengths[1:], lengths[:-1]))
    before = np.where(position[order] > 0, np.frombuffer(joined, np.uint8)[start[order] - 1].astype(int), -1)
    # How many neighbours up to each suffix are preceded by different bytes.
    changes = np.append(0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0)))
    places, changes = list(zip(number.tolist(), position.tolist())), changes.tolist()
    for first, last, length, members in _intervals(shared, order, size):
        if changes[last] > changes[first]:
            yield [places[i] for i in sorted(members)], length


def _row_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_FILED_SCHEMA = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("strings", pa.int32()),
                           ("bytes", pa.binary()), ("source_doc", pa.int64()), ("source_start", pa.int32())])
_REPEATS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                             ("source_doc", pa.int64()), ("source_start", pa.int32())])


def byte_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """All places of repeats of ``size`` bytes or more, each with an earlier place of the same bytes.

    Returns ``doc_id``, ``start``, ``length``, ``source_doc`` and ``source_start``.  Places of one
    repeat form a group: their sources lead to its first place, by ``doc_id`` and then
    position, which has no row of its own.  A repeat longer than about one and a half
    times ``size`` comes as several that overlap; repeats inside a longer one are left out.  ``docs`` has a unique long ``doc_id`` and
    ``text``, a binary; rows that are equal in both are one document.
    """
    def met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in _pieces(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), size):
                doc_id, _, _, least, times = _runs(pieces, size)
                yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(least), pa.array(times)], ["doc_id", "least", "times"])

    def filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of the runs whose hash comes again, without those that this batch holds at an earlier place."""
        for batch in batches:
            rows, seen = [], {}
            several = np.unique(batch["several"].flatten().to_numpy(zero_copy_only=False))
            by_id = sorted(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()), key=lambda row: row[0])
            for pieces in _pieces(range(len(by_id)), [text for _, text in by_id], size):
                for number, run_start, run_strings, least, common in _again(_runs(pieces, size), several):
                    doc_id, text = by_id[number]
                    step = 1 if common else run_strings
                    for start in range(run_start, run_start + run_strings, step):
                        part = text[start:start + step + size - 1]
                        source = seen.setdefault((least, part), (doc_id, start))
                        if source == (doc_id, start):
                            key = xxhash.xxh64_intdigest(part) - (1 << 63) if common else least
                            rows.append((key, doc_id, start, step, part, None, None))
                            continue
                        _, last_id, last, strings, part, *last_source = rows[-1] if rows else (None,) * 7
                        if part is None and last_id == doc_id and last + strings == start and last_source == [source[0], source[1] - strings]:
                            # Copies go on where the last one ended: one row for both.
                            rows[-1] = (doc_id, doc_id, last, strings + step, None, *last_source)
                        else:
                            rows.append((doc_id, doc_id, start, step, None, *source))
            yield _row_batch(rows, _FILED_SCHEMA)

    def repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            own = batch.to_pylist()
            yield _row_batch([(r["doc_id"], r["start"], r["strings"] + size - 1, r["source_doc"], r["source_start"])
                              for r in own if r["bytes"] is None], _REPEATS_SCHEMA)
            group += [r for r in own if r["bytes"] is not None]
            # The last key may go on in the next batch.
            whole = next((i for i in range(len(group), 0, -1) if group[i - 1]["key"] != group[-1]["key"]), 0)
            yield from of_groups(group[:whole])
            group = group[whole:]
        yield from of_groups(group)

    def of_groups(runs: list[dict]) -> Iterator[pa.RecordBatch]:
        rows, distinct = [], []
        first: dict[bytes, tuple[int, int]] = {}
        for run in runs:
            place = run["doc_id"], run["start"]
            source = first.get(run["bytes"])
            if source is None:
                first[run["bytes"]] = place
                distinct.append(run)
            elif source != place:
                rows.append((*place, len(run["bytes"]), *source))
        if distinct:
            # Runs are in order, so a repeat's first place is the earliest.
            found = sorted((text, position, -length, *places[0])
                           for places, length in maximal_repeats([r["bytes"] for r in distinct], [r["strings"] for r in distinct], size)
                           for text, position in places[1:])
            last, end = -1, 0
            for text, position, length, source, at in found:
                if text != last or position - length > end:
                    last, end = text, position - length
                    rows.append((distinct[text]["doc_id"], distinct[text]["start"] + position, -length,
                                 distinct[source]["doc_id"], distinct[source]["start"] + at))
        yield _row_batch(rows, _REPEATS_SCHEMA)

    runs = docs.select("doc_id", "text").mapInArrow(met, _MET)
    # Each hash is counted before the shuffle; a common one is spread by the join's skew handling.
    several = runs.groupBy("least").agg(F.sum("times").alias("times")).where(F.col("times") > 1)
    # Only hashes are moved: finding their places in the texts again takes less than moving those too.
    kept = (runs.select("doc_id", "least")
            .join(several.selectExpr("least", f"2 * least + int(times > {COMMON}) as met"), "least")
            .groupBy("doc_id").agg(F.collect_set("met").alias("several")))
    return (docs.select("doc_id", "text").join(kept, "doc_id").mapInArrow(filed, _FILED)
            .repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(repeats, _REPEATS))


def remove_repeated_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """Drops every byte in a string of ``size`` bytes that also starts earlier: in a
    document with a smaller ``doc_id``, or before in the same one.

    Texts are taken as UTF-8; strings never cross documents and are compared in the
    input, not in what is left.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes), ``kept_sha256`` and ``kept``: the bytes left where some were
    removed, else null.  ``docs`` needs one ``text`` for each ``doc_id``; rows without a
    doc_id are left out, and a document delivered several times keeps all its rows,
    each with the same result.  A null text has no bytes.
    """
    docs = docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    spans = byte_repeats(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "spans"))):
                text, kept, end, removed, runs = text or b"", [], 0, 0, 0
                for start, length in sorted((span["start"], span["length"]) for span in found or ()):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                        end = start
                    removed += max(0, start + length - end)
                    end = max(end, start + length)
                left = b"".join([*kept, text[end:]])
                rows.append((doc_id, len(text), removed, runs, hashlib.sha256(left).hexdigest(), left if runs else None))
            yield _row_batch(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.binary())])
    # The texts are dealt out by doc_id once: this join uses the exchange made for the search.
    return (docs.join(spans, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
