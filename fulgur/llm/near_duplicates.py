"""Near-duplicate documents by SimHash, linked through a byte-position index.

Two 64-bit fingerprints that differ in at most 4 bits agree in at least 4 of
their 8 bytes.  The inverted index lists fingerprints under their positional
bytes, three positions to a key so that lists stay short; the 20 triples are
chosen so that any 4 positions contain one of them, hence every such pair
meets in a list.  In a list, the shared positional bytes of each pair are
tallied, pairs below the guaranteed minimum are dropped, and the rest are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.llm.fingerprints import simhash
from fulgur.llm.tables import stored
from fulgur.operators.components import connected_components

MAX_BITS = 4
MIN_SHARED_BYTES = 8 - MAX_BITS
#: Fingerprints of one list compared in one task; longer lists are compared block by block.
BLOCK = 4096
# Three groups of positions: any 4 positions include three of one group, or two
# of a group and one of the next.
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [group for group in _GROUPS if len(group) == 3] + [
    (*pair, one) for i, group in enumerate(_GROUPS) for pair in combinations(group, 2)
    for one in _GROUPS[(i + 1) % 3]]


def document_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (the 64 bits as a signed long)."""
    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py(), shingle_words) for text in batch["text"]],
                              np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(prints, "doc_id long, fingerprint long"))


def _postings(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and triple; ``key`` holds the triple's number and bytes."""
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))
    keys = [sum((byte(p) * F.lit(1 << 8 * i) for i, p in enumerate(triple)), F.lit(n << 24))
            for n, triple in enumerate(TRIPLES)]
    return prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))


def _in_blocks(postings: DataFrame) -> DataFrame:
    """Splits lists over ``BLOCK`` rows: each pair of blocks gets a group of its own."""
    long_lists = (postings.groupBy("key").count().where(F.col("count") > BLOCK)
                  .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    return (postings.join(long_lists, "key", "left")
            .select("key", "node", "fingerprint", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("key", "node", "fingerprint",
                    F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


class _Forest:
    """Joins linked nodes; keeps only the links that join two groups of this task."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def _root(self, node: int) -> int:
        parent = self._parent
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = parent[up]
            node = up
        return node

    def joining(self, links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        kept = []
        for link in links:
            one, other = map(self._root, link)
            if one != other:
                self._parent[one] = other
                kept.append(link)
        return kept


def _links_of_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of each list's links; lists are runs of equal (key, low, high)."""
    names, held, forest = ("key", "low", "high", "node", "fingerprint"), None, _Forest()
    for batch in batches:
        rows = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        # The last list may go on in the next batch.
        cut = int(np.argmax(np.logical_and.reduce([c == c[-1:] for c in rows[:3]]))) if len(rows[0]) else 0
        held = [c[cut:] for c in rows]
        yield from _compare(forest, *(c[:cut] for c in rows))
    if held is not None:
        yield from _compare(forest, *held)


def _compare(forest: _Forest, key, low, high, node, prints) -> Iterator[pa.RecordBatch]:
    """Compares each row with the 1st, 2nd, ... next of its list, all lists at once."""
    at, step = np.arange(len(key)), 1
    while len(at := at[at + step < len(key)]):
        to = at + step
        at = at[(key[at] == key[to]) & (low[at] == low[to]) & (high[at] == high[to])]
        to = at + step
        differing = prints[at] ^ prints[to]
        shared = np.sum(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1)
        kept = shared >= MIN_SHARED_BYTES
        kept[kept] = np.bitwise_count(differing[kept].view(np.uint64)) <= MAX_BITS
        if links := forest.joining(zip(node[at[kept]].tolist(), node[to[kept]].tolist())):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ends, pa.int64()) for ends in zip(*links)], ["src", "dst"])
        step += 1


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that connect all nodes whose fingerprints differ
    in at most 4 bits, directly or over others.

    ``prints`` has distinct fingerprints, each with its ``node``.
    """
    return (_in_blocks(_postings(prints)).repartition("key", "low", "high")
            .sortWithinPartitions("key", "low", "high")
            .mapInArrow(_links_of_lists, "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest doc_id reachable over fingerprints that differ in at most 4 bits.

    Every row of ``docs`` (``doc_id``, ``text``; others are ignored) gives a
    row.  Texts without words, null ones included, share fingerprint zero and
    are linked like any others.  A row without a doc_id gets the component of
    the rows with its fingerprint, or null if none of them has a doc_id.
    """
    prints = stored(document_fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = stored(fingerprint_links(nodes.where("node is not null")), "fingerprint-links")
    components = connected_components(links)
    named = (nodes.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group.

    Of rows that repeat a doc_id one stays.  Rows without a doc_id can't be
    told apart; they are not compared and all stay.
    """
    named = docs.where("doc_id is not null")
    first = near_duplicate_groups(named, shingle_words).where("doc_id = component_id").select("doc_id")
    return (named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(*docs.columns).unionByName(docs.where("doc_id is null")))
