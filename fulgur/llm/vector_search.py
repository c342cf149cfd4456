"""Exact top-k search by inner product over norm buckets.

After LEMP (Teflioudi and Gemulla, "Exact and Approximate Maximum Inner Product
Search with LEMP", TODS 2017): vectors lie in buckets of similar length.  The
longest ones give each query a first k-th best score.  In every other bucket
that score and the bucket's greatest length make a local cosine threshold:
over 1 the bucket is skipped, a high one prunes by coordinates, a lower one by
length, and the vectors that are left are verified by their exact product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.llm.tables import stored

BUCKET = 4096
QUERY_BLOCK = 1024
#: From this local cosine threshold on, coordinates prune better than lengths.
COORDINATES_FROM = 0.8
#: Coordinates looked at: the query's largest.
FOCUS = 5
_BLOCK = "first long, longest double, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors of similar length, longest first."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            longest = float(np.sqrt((values.astype(np.float64) ** 2).sum(axis=1).max()))
            return pa.RecordBatch.from_pylist([{"first": int(ids[0]), "longest": longest, "ids": ids.tobytes(),
                                                "vectors": values.tobytes()}])

        ids, values = np.empty(0, np.int64), None
        for batch in batches:
            if len(batch):
                new = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                ids = np.append(ids, batch["vec_id"].to_numpy())
                values = new if values is None else np.concatenate([values, new])
            while len(ids) >= size:
                yield row(ids[:size], values[:size])
                ids, values = ids[size:], values[size:]
        if len(ids):
            yield row(ids, values)

    return (vectors.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
            .select("vec_id", "vector").mapInArrow(pack, _BLOCK))


def _coordinate_candidates(query: np.ndarray, cosine: float, unit: np.ndarray) -> np.ndarray:
    """Vectors that can reach the cosine, judged by the query's largest coordinates."""
    alive = np.ones(len(unit), bool)
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        middle, reach = query[f] * cosine, np.sqrt((1 - cosine ** 2) * max(0.0, 1 - query[f] ** 2)) + 1e-9
        if query[f] >= -cosine:
            alive &= unit[:, f] >= middle - reach
        if query[f] <= cosine:
            alive &= unit[:, f] <= middle + reach
    return np.flatnonzero(alive)


def _best(k: int, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray,
          ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, vector ids, scores): for each query its k best of a bucket that reach ``least``."""
    lengths, sizes = np.sqrt((vectors ** 2).sum(axis=1)), np.sqrt((queries ** 2).sum(axis=1))
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.nan_to_num(least / (sizes * lengths.max()), nan=-np.inf, posinf=np.inf, neginf=-np.inf)
    by_length = np.flatnonzero(cosine < COORDINATES_FROM)
    order = np.argsort(-lengths, kind="stable")
    # Queries that need vectors of similar length share a product.
    by_length = by_length[np.argsort(-cosine[by_length], kind="stable")]
    for i in range(0, len(by_length), 256):
        some = by_length[i:i + 256]
        needed = max(0.0, float(cosine[some].min())) * lengths.max() * (1 - 1e-9)
        reach = order[:int(np.searchsorted(-lengths[order], -needed, "right"))]
        scores = queries[some] @ vectors[reach].T
        for q, own in zip(some, scores):
            yield _top(k, query_ids[q], least[q], ids[reach], own)
    for q in np.flatnonzero((cosine >= COORDINATES_FROM) & (cosine <= 1 + 1e-9)):
        alive = _coordinate_candidates(queries[q] / sizes[q], min(1.0, float(cosine[q])), unit)
        yield _top(k, query_ids[q], least[q], ids[alive], vectors[alive] @ queries[q])


def _top(k, query_id, least, ids, scores) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kept = np.flatnonzero((scores >= least) & (ids != query_id))
    if len(kept) > k:
        kept = kept[scores[kept] >= np.partition(scores[kept], -k)[-k]]
        kept = kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.full(len(kept), query_id), ids[kept], scores[kept].astype(np.int64)


def _search(pairs: DataFrame, k: int) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1).astype(np.float64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1).astype(np.float64)
                least = dict(zip(row["bounded"] or [], row["bounds"] or []))
                bounds = np.array([least.get(q, -np.inf) for q in query_ids.tolist()])
                found = [np.concatenate(part) for part in zip(*_best(k, queries, query_ids, bounds, vectors, ids))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(find, _FOUND)


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` vectors with the greatest inner products, ties to the
    smaller ``vec_id``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of longs, all of one size,
    without nulls; products must stay under 2^53).  Rows of the query's own id
    are no candidates.  Repeated rows are candidates of their own.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sized = lambda df: df.select("vec_id", "vector", norm.alias("norm"))
    buckets = stored(_blocks(sized(vectors), BUCKET), "vector-buckets")
    asked = stored(_blocks(sized(queries), QUERY_BLOCK).select(
        F.col("first").alias("query_block"), F.col("longest").alias("longest_query"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")

    # The bucket of the longest vectors bounds each query's k-th best score from below.
    top = buckets.orderBy(F.desc("longest"), "first").limit(1)
    no_bounds = [F.lit(None).cast("array<long>").alias("bounded"), F.lit(None).cast("array<long>").alias("bounds")]
    first = stored(_search(asked.join(F.broadcast(top)).select("*", *no_bounds), k), "first-scores")
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("bound")).where(F.col("n") >= k)

    # Bounds travel with their block of queries; every block meets every other bucket.
    members = asked.select("query_block", "query_ids").mapInArrow(_members, "query_block long, query_id long")
    of_block = (members.join(bounds, "query_id").groupBy("query_block")
                .agg(F.collect_list("query_id").alias("bounded"), F.collect_list("bound").alias("bounds")))
    blocks = asked.join(of_block, "query_block", "left")
    rest = buckets.join(F.broadcast(top.select(F.col("first").alias("top"))), F.col("first") == F.col("top"), "left_anti")
    found = first.unionByName(_search(blocks.join(rest), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch["query_block"].to_pylist(), batch["query_ids"].to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), pa.array(ids)],
                                             ["query_block", "query_id"])


def scaled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component.  Rows without
    an id, without components or with a null or non-finite one are left out."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                             & F.forall("embedding", component))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
