"""Token files compressed by Re-Pair grammars, with random access.

Documents are written in ascending order of their ids, in shards that cover
consecutive ranges.  A shard holds blocks of whole documents.  Each block has
its own grammar: frequent pairs of neighbouring symbols are replaced by new
symbols again and again, and the rules are stored with the lengths they expand
to, so that any stretch of tokens can be decoded without the rest.  Files are
Parquet, written by Spark's committer: a repeated task leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.llm.encoding import text_encoder

#: Tokens of a block; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 20
ROUNDS = 6
#: New symbols of a round; with a vocabulary of 50,000 all symbols fit in 16 bits.
RULES_PER_ROUND = 2500
MIN_COUNT = 8
_SLOTS = 1 << 16
BLOCKS = ("shard int, block int, start_in_shard long, n_tokens long, first_rule int, doc_ids array<long>, "
          "doc_tokens array<long>, rules binary, rule_lengths binary, symbols binary")


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes ^ codes >> 13 ^ codes >> 19) & (_SLOTS - 1)


def _frequent_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent codes, the positions that hold one, and which one each holds.

    Codes are looked up in a small table.  Of those that share a slot there, one
    is returned; the others are as frequent in the next round.
    """
    ordered = np.sort(codes)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(first, append=len(ordered))
    often = np.flatnonzero(counts >= MIN_COUNT)
    pairs = ordered[first[often[np.argsort(-counts[often], kind="stable")[:RULES_PER_ROUND]]]]
    if not len(pairs):
        return pairs, np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.zeros(_SLOTS, np.int32)
    owner[_slots(pairs)] = np.arange(len(pairs))
    pairs = pairs[owner[_slots(pairs)] == np.arange(len(pairs))]
    owner[:] = 0
    owner[_slots(pairs)] = np.arange(len(pairs))
    held = owner[_slots(codes)]
    at = np.flatnonzero(pairs[held] == codes)
    return pairs, at, held[at]


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, their expansion lengths, symbols).  Rule i makes two symbols out
    of symbol ``first_rule + i``; all ids must be under ``first_rule``."""
    # Pairs of 16-bit symbols are sorted faster than those of wider ones.
    bits, kind = (16, np.uint32) if first_rule + ROUNDS * RULES_PER_ROUND <= 1 << 16 else (32, np.uint64)
    symbols, rules, lengths = ids.astype(kind), np.empty((0, 2), np.int64), np.empty(0, np.int64)
    for _ in range(ROUNDS):
        if len(symbols) <= MIN_COUNT:
            break
        pairs, at, rule = _frequent_pairs(symbols[:-1] << bits | symbols[1:])
        if not len(pairs):
            break
        # Of overlapping pairs, every other one from the left is replaced.
        order = np.arange(len(at))
        new_run = np.append(True, np.diff(at) > 1)
        kept = (order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0
        own = np.stack([pairs >> bits, pairs & ((1 << bits) - 1)], axis=1).astype(np.int64)
        symbols[at[kept]] = first_rule + len(rules) + rule[kept]
        left = np.ones(len(symbols), bool)
        left[at[kept] + 1] = False
        symbols = symbols[left]
        size = lambda s: np.where(s < first_rule, 1, np.append(lengths, 0)[np.maximum(s - first_rule, -1)])
        rules, lengths = np.concatenate([rules, own]), np.append(lengths, size(own).sum(axis=1))
    return rules, lengths, symbols


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    symbols = symbols.astype(np.int64)
    while (made := symbols >= first_rule).any():
        to = np.arange(len(symbols)) + np.cumsum(made) - made
        out = np.empty(len(symbols) + int(made.sum()), np.int64)
        two = rules[symbols[made] - first_rule]
        out[to], out[to[made]], out[to[made] + 1] = symbols, two[:, 0], two[:, 1]
        symbols = out
    return symbols.astype("<u4")


def _packed(values: np.ndarray) -> bytes:
    """Unsigned integers of 2 bytes if all fit, else of 4, behind a byte that says which."""
    wide = values.size and values.max() >= 1 << 16
    return b"\4" + values.astype("<u4").tobytes() if wide else b"\2" + values.astype("<u2").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


class Block:
    """A stored block of documents."""

    def __init__(self, first_rule: int, rules: bytes, rule_lengths: bytes, symbols: bytes):
        self._first_rule = first_rule
        self._rules = _unpacked(rules).reshape(-1, 2).astype(np.int64)
        self._lengths, self._symbols = _unpacked(rule_lengths), _unpacked(symbols)

    def ids(self) -> np.ndarray:
        """All ids of the block; each rule is expanded once."""
        first = self._first_rule
        table = np.append(np.arange(first, dtype="<u4"), expand(np.arange(first, first + len(self._rules)), self._rules, first))
        lengths = np.append(np.ones(first, np.int64), self._lengths)
        begins = np.cumsum(lengths) - lengths
        sizes = lengths[self._symbols]
        ends = np.cumsum(sizes)
        return table[np.repeat(begins[self._symbols] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block; only symbols that reach into them are expanded."""
        made = self._symbols >= self._first_rule
        sizes = np.ones(len(self._symbols), np.int64)
        sizes[made] = self._lengths[self._symbols[made].astype(np.int64) - self._first_rule]
        ends = np.cumsum(sizes)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        skipped = int(ends[first] - sizes[first]) if first < len(ends) else 0
        return expand(self._symbols[first:last + 1], self._rules, self._first_rule)[start - skipped:stop - skipped]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0,
                      vocabulary: int = 50_257) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, to a new folder.

    ``docs`` needs ``doc_id`` and ``text``.  Rows without a doc_id come first;
    rows with the same one follow each other in the order of their texts' hashes.
    A null or empty text is only its ``end_id``.
    """
    end = end_id.to_bytes(4, "little")

    def block(shard: int, number: int, start: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        rules, lengths, symbols = compress(np.frombuffer(b"".join(parts), "<u4"), vocabulary)
        sizes = [len(part) // 4 for part in parts]
        row = {"shard": shard, "block": number, "start_in_shard": start, "n_tokens": sum(sizes),
               "first_rule": vocabulary, "doc_ids": doc_ids, "doc_tokens": sizes,
               "rules": _packed(rules.ravel()), "rule_lengths": _packed(lengths), "symbols": _packed(symbols)}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("start_in_shard", pa.int64()),
            ("n_tokens", pa.int64()), ("first_rule", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
            ("symbols", pa.binary())]))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        number = start = held = 0
        doc_ids, parts = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                if parts and held + len(ids) // 4 > BLOCK_TOKENS:
                    yield block(shard, number, start, doc_ids, parts)
                    number, start, held, doc_ids, parts = number + 1, start + held, 0, [], []
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids) // 4
        if parts:
            yield block(shard, number, start, doc_ids, parts)

    ordered = (docs.selectExpr("cast(doc_id as long) doc_id", "text")
               .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")))
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard; a running sum over them places each shard.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Block(row["first_rule"], row["rules"], row["rule_lengths"], row["symbols"]).ids()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["start_in_shard"]), pa.array(row["doc_tokens"], pa.int64()),
                     pa.array(sums, pa.int64())], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    decoded = blocks.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (decoded.join(shards, "shard")
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents with this id, decoded from their blocks alone."""
    rows = spark.read.schema(BLOCKS).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id)))
    found = []
    for row in rows.toLocalIterator():
        stored, ends = Block(row.first_rule, row.rules, row.rule_lengths, row.symbols), np.cumsum(row.doc_tokens)
        found += [stored.slice(int(end - size), int(end))
                  for own, size, end in zip(row.doc_ids, row.doc_tokens, ends) if own == doc_id]
    return found
