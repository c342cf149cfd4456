"""Packs tokenised documents into training sequences of bounded length.

Bounded-space online best-fit: pieces go, as they arrive, into the open
sequence they fill best.  Open sequences are found through a bitset keyed by
free space; when their number reaches its limit, the fullest one closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fulgur.llm.encoding import text_encoder

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")
ID_BYTES = 4


class OpenSequences:
    """At most ``limit`` open sequences of ``length`` tokens.

    Bit f of ``_free`` is set while some open sequence has f tokens free.
    """

    def __init__(self, length: int, limit: int, first_id: int = 0):
        self._length, self._limit, self._next_id = length, limit, first_id
        self._free, self._open = 0, 0
        self._by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, free: int) -> int:
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free ^= 1 << free
        self._open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of ``size`` tokens."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self._limit:
                self._take((self._free & -self._free).bit_length() - 1)
            sequence, free = self._next_id, self._length
            self._next_id += 1
        left = free - size
        if left:
            self._by_free[left].append(sequence)
            self._free |= 1 << left
            self._open += 1
        return sequence, self._length - free


def _pieces(doc_id: int | None, ids: bytes, length: int) -> Iterator[tuple]:
    step = length * ID_BYTES
    for piece, at in enumerate(range(0, len(ids), step)):
        part = ids[at:at + step]
        yield doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048,
                   end_id: int = 0, open_sequences: int = 4096) -> DataFrame:
    """One row per piece: its place in its document and in its sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is its ids followed by ``end_id`` (a null or empty text is only
    that), and only documents over ``length`` tokens are cut.  Each task packs
    its own part of the table, so nothing is shuffled; within an arriving
    batch the longest pieces are placed first.  Rows with equal or null ids
    are packed like any others.  ``sequence_id`` is unique, not dense.
    """
    end = end_id.to_bytes(ID_BYTES, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        sequences = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces = [piece for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                      for piece in _pieces(doc_id, encoder.encode(text.as_py()) + end, length)]
            pieces.sort(key=lambda piece: -piece[3])
            rows = [piece + sequences.place(piece[3]) for piece in pieces]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                    schema=schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
