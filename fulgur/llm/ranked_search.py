"""Ranks documents for short texts by term impacts, over compressed quadtrees.

After the K2-treap (Brisaboa et al., "Aggregated 2D Range Queries on Clustered
Points", Information Systems 2016).  A block of documents is a grid with a row
per term and a column per document; a point's value is the term's impact
there.  The grid is split into quarters again and again, and every quarter that
is not empty stores the greatest impact in it.  A search follows the rows of all
its terms down at once: their weighted maxima bound the scores in a range of
documents, and ranges are opened best first until none can reach the k best.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.llm.tables import LARGE_ROWS, single_row_batches, stored

#: A block ends after so many documents or points, whatever comes first.
BLOCK_DOCUMENTS, BLOCK_POINTS = 1 << 14, 1 << 18
#: Searches that share a row, and document ranges opened at once.
SEARCHES, WIDTH = 1024, 512
# ASCII letters in lower case and digits stay, as do all bytes of other characters.
_TERM_BYTES = bytes(c if chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))
_BLOCK = "doc_ids binary, terms array<binary>, frequencies array<long>, nodes array<binary>, maxima array<binary>"
_FOUND = "item_id long, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def impact(frequency: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much a term counts in a document of ``length`` terms, in millionths, before its weight."""
    size = 10 + 90 * length * documents // total
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * size)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of ``x`` with a zero before each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTree:
    """A grid's quarters, level by level from the whole grid to single points.

    ``nodes[i]`` tells by four bits which quarters of a cell hold points, and
    ``maxima[i]`` the greatest impact in it.  Cells of a level are in Z-order, so
    a cell's quarters follow those of all cells before it.
    """

    def __init__(self, nodes: list[np.ndarray], maxima: list[np.ndarray]):
        # A last cell without points stands for all empty ones.
        self.nodes = [np.append(level, np.uint8(0)) for level in nodes]
        self.maxima = [np.append(level, np.uint32(0)).astype(np.int64) for level in maxima]
        self.first = [np.cumsum(_BITS[level]) - _BITS[level] for level in self.nodes]

    @staticmethod
    def levels(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        cells = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(cells)
        cells, values = cells[order], values[order].astype(np.uint32)
        nodes, maxima = [np.zeros(len(cells), np.uint8)], [values]
        for _ in range(max(int(rows.max()), int(columns.max()), 1).bit_length()):
            above = cells >> np.uint64(2)
            starts = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            nodes.append(np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8), starts))
            maxima.append(np.maximum.reduceat(maxima[-1], starts))
            cells = above[starts]
        return nodes[::-1], maxima[::-1]

    def best(self, k: int, rows: np.ndarray, weights: np.ndarray, doc_ids: np.ndarray,
             least: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the ``k`` best documents that score ``least`` or more, ties to smaller ids."""
        depth = len(self.nodes) - 1
        found = np.empty(0, np.int64), np.empty(0, np.int64)
        heap: list[tuple] = []

        def push(level: int, columns: np.ndarray, cells: np.ndarray, bounds: np.ndarray) -> None:
            order = np.argsort(-bounds, kind="stable")[:int((bounds >= least).sum())]
            if len(order):
                # The id keeps the heap from comparing arrays.
                heapq.heappush(heap, (-int(bounds[order[0]]), id(order), level, columns[order], cells[order], bounds[order], order))

        top = np.zeros((1, len(rows)), np.int64)
        push(0, np.zeros(1, np.int64), top, self.maxima[0][top] @ weights)
        while heap and -heap[0][0] >= least:
            _, _, level, columns, cells, bounds, _ = heapq.heappop(heap)
            if len(columns) > WIDTH:
                push(level, columns[WIDTH:], cells[WIDTH:], bounds[WIDTH:])
                columns, cells, bounds = columns[:WIDTH], cells[:WIDTH], bounds[:WIDTH]
            if level == depth:
                ids, scores = np.append(found[0], doc_ids[columns]), np.append(found[1], bounds)
                order = np.lexsort((ids, -scores))[:k]
                found = ids[order], scores[order]
                if len(order) == k:
                    least = max(least, int(found[1][-1]))
                continue
            quarter = 2 * (rows >> (depth - level - 1) & 1) + np.arange(2)[:, None]
            node = self.nodes[level][cells][:, None, :]
            place = self.first[level][cells][:, None, :] + _BITS[node & ((1 << quarter) - 1)]
            below = np.where(node >> quarter & 1, place, len(self.nodes[level + 1]) - 1).reshape(-1, len(rows))
            push(level + 1, (2 * columns[:, None] + np.arange(2)).ravel(), below, self.maxima[level + 1][below] @ weights)
        return found


_BITS = np.array([bin(i).count("1") for i in range(16)], np.int64)


class _Block:
    """Documents on their way into one grid."""

    def __init__(self):
        self.rows: defaultdict[bytes, int] = defaultdict()
        self.rows.default_factory = self.rows.__len__
        self.doc_ids, self.lengths, self.found, self.counts, self.points = [], [], [], [], 0

    def add(self, doc_id: int, words: list[bytes]) -> None:
        rows, counts = np.unique(np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words)), return_counts=True)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(words))
        self.found.append(rows)
        self.counts.append(counts)
        self.points += len(rows)

    def row(self, documents: int, total: int) -> pa.RecordBatch:
        each = [len(rows) for rows in self.found]
        rows = np.concatenate(self.found)
        values = impact(np.concatenate(self.counts), np.repeat(self.lengths, each), documents, total)
        nodes, maxima = ImpactTree.levels(rows, np.repeat(np.arange(len(each)), each), values)
        return pa.RecordBatch.from_pylist([{
            "doc_ids": np.array(self.doc_ids, np.int64).tobytes(), "terms": list(self.rows),
            "frequencies": np.bincount(rows), "nodes": [level.tobytes() for level in nodes],
            "maxima": [level.tobytes() for level in maxima]}], _BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema([("doc_ids", pa.binary()), ("terms", pa.list_(pa.binary())), ("frequencies", pa.list_(pa.int64())),
                           ("nodes", pa.list_(pa.binary())), ("maxima", pa.list_(pa.binary()))])


def _text_terms(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return (terms(text.as_py()) for text in batch["text"])


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [len(words) for words in _text_terms(batch)]
        yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, lengths))], "total": [sum(lengths)]})


def impact_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The quadtrees of all documents, one row per block, and the number of documents with terms."""
    docs = docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    size = docs.select("text").mapInArrow(_sizes, "documents long, total long").agg(F.sum("documents"), F.sum("total")).first()
    documents, total = size[0] or 0, size[1] or 0

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for doc_id, words in zip(batch["doc_id"].to_pylist(), _text_terms(batch)):
                if words:
                    block.add(doc_id, words)
                if len(block.doc_ids) >= BLOCK_DOCUMENTS or block.points >= BLOCK_POINTS:
                    yield block.row(documents, total)
                    block = _Block()
        if block.doc_ids:
            yield block.row(documents, total)

    return stored(docs.mapInArrow(build, _BLOCK), "impact-index", **LARGE_ROWS), documents


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(item, term) for item, words in zip(batch["item_id"].to_pylist(), _text_terms(batch)) for term in set(words)]
        yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.binary())],
                                         ["item_id", "term"])


def _searches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for up to ``SEARCHES`` items."""
    for batch in batches:
        for start in range(0, len(batch), SEARCHES):
            some = batch.slice(start, SEARCHES)
            yield pa.RecordBatch.from_pylist([{name: some[name].to_pylist() for name in some.schema.names}],
                                             pa.schema([(f.name, pa.list_(f.type)) for f in some.schema]))


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; ties go to the smaller ``doc_id``.

    A score sums, over the item's different terms, the term's weight (rare ones
    weigh more) times its impact in the document (more for frequent terms and short
    documents); only scores above 0 count.  ``docs`` has ``doc_id`` and ``text``,
    ``items`` has ``item_id`` and ``text``; rows without an id are left out, and a
    null text has no terms.  Repeated documents are ranked each on their own;
    rows of one ``item_id`` are one item with the terms of all.
    """
    index, documents = impact_index(docs)
    asked = (items.where("item_id is not null").selectExpr("cast(item_id as long) item_id", "cast(text as binary) text")
             .mapInArrow(_item_terms, "item_id long, term binary").distinct())
    # Of the index's terms only those asked for are counted over all blocks.
    counted = (index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t"))
               .select(F.col("t.terms").alias("term"), F.col("t.frequencies").alias("n"))
               .join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n")))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("n") + 1)))
    weighted = (asked.join(counted, "term").select("item_id", F.struct("term", weight.alias("weight")).alias("t"))
                .groupBy("item_id").agg(F.collect_list("t").alias("t"))
                .select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))
    searches = stored(weighted.mapInArrow(_searches, "item_id array<long>, terms array<array<binary>>, weights array<array<long>>")
                      .withColumnRenamed("terms", "asked"), "searches")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, int] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch[name][i].as_py() for name in batch.schema.names}
                rows = {term: row for row, term in enumerate(block["terms"])}
                tree = ImpactTree([np.frombuffer(level, np.uint8) for level in block["nodes"]],
                                  [np.frombuffer(level, np.uint32) for level in block["maxima"]])
                doc_ids = np.frombuffer(block["doc_ids"], np.int64)
                for item, own, weights in zip(block["item_id"], block["asked"], block["weights"]):
                    known = [(rows[term], weight) for term, weight in zip(own, weights) if term in rows]
                    if not known:
                        continue
                    ids, scores = tree.best(k, *np.array(known, np.int64).T, doc_ids, least.get(item, 1))
                    if len(ids) == k:
                        least[item] = int(scores[-1])
                    if len(ids):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                                         ["item_id", "doc_id", "score"])

    # Spark broadcasts the searches if they are small, and else pairs the blocks of both sides.
    found = index.drop("frequencies").crossJoin(searches).mapInArrow(search, _FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
              .select("item_id", "rank", "doc_id", "score"))
    # The batches' size counts when a job runs, so the search runs here.
    with single_row_batches(docs.sparkSession):
        return stored(ranked, "ranked-documents")
