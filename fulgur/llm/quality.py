"""Text quality by a small convolutional network over bytes, in numpy.

Bytes are embedded; filters slide over chunks of 16 bytes that start every 8
bytes, so that each byte lies in two chunks and the whole document is covered.
Each filter's greatest answer over all chunks goes into a hidden layer that
ends in one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STEP = 8
EMBEDDED, FILTERS, HIDDEN = 4, 48, 16
#: Bytes whose chunks are held at once; longer texts are pooled part by part.
BYTES_AT_ONCE = 1 << 20


def _steps(text: str | None) -> np.ndarray:
    """The text's bytes in rows of ``STEP``, with a row of zeros before and after."""
    data = (text or "").encode("utf-8", "surrogatepass")
    rows = -(-len(data) // STEP) + 2
    return np.frombuffer(bytes(STEP) + data + bytes(rows * STEP - STEP - len(data)), np.uint8).reshape(-1, STEP)


class QualityNet:
    """Weights of the network; ``score`` works on any number of texts."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "bytes": normal(256, EMBEDDED, scale=0.5),
            "filters": normal(2 * STEP * EMBEDDED, FILTERS, scale=(2 * STEP * EMBEDDED) ** -0.5),
            "offsets": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN, scale=FILTERS ** -0.5),
            "hidden_offsets": np.zeros(HIDDEN, np.float32),
            "out": normal(HIDDEN, scale=HIDDEN ** -0.5),
            "out_offset": np.zeros(1, np.float32),
        }

    def pooled(self, texts: list[np.ndarray], places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's greatest answer in each text, and on request the row where its chunk starts."""
        w, half = self.weights, STEP * EMBEDDED
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(texts), FILTERS), np.int64) if places else None
        own = []
        for number, rows in enumerate(texts):
            for at in range(0, len(rows) - 1, BYTES_AT_ONCE // STEP):
                own.append((number, at, rows[at:at + BYTES_AT_ONCE // STEP + 1]))
        while own:
            size = count = 0
            while count < len(own) and (not count or size + own[count][2].size <= BYTES_AT_ONCE):
                size, count = size + own[count][2].size, count + 1
            group, own = own[:count], own[count:]
            embedded = w["bytes"][np.concatenate([rows for *_, rows in group])].reshape(-1, half)
            answers = embedded[:-1] @ w["filters"][:half]
            answers += embedded[1:] @ w["filters"][half:]
            begin = 0
            for number, at, rows in group:
                part = answers[begin:begin + len(rows) - 1]
                top = part.max(axis=0)
                if places:
                    where[number] = np.where(top > best[number], at + part.argmax(axis=0), where[number])
                best[number] = np.maximum(best[number], top)
                begin += len(rows)
        return best + w["offsets"], where

    def _combined(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        seen = np.maximum(pooled, 0)
        hidden = np.maximum(seen @ w["hidden"] + w["hidden_offsets"], 0)
        margin = np.clip(hidden @ w["out"] + w["out_offset"], -30, 30)
        return seen, hidden, 1 / (1 + np.exp(-margin))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return self._combined(self.pooled([_steps(text) for text in texts])[0])[2].astype(np.float64)

    def slopes(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss; only the chunks that won a filter matter."""
        w = self.weights
        pooled, where = self.pooled(texts, places=True)
        seen, hidden, p = self._combined(pooled)
        margin = ((p - labels) / len(labels)).astype(np.float32)
        to_hidden = np.outer(margin, w["out"]) * (hidden > 0)
        to_filters = (to_hidden @ w["hidden"].T) * (pooled > 0)
        chunks = np.stack([np.concatenate([rows[at], rows[at + 1]], axis=1) for rows, at in zip(texts, where)])
        embedded = w["bytes"][chunks].reshape(len(texts), FILTERS, -1)
        to_bytes = (to_filters[:, :, None] * w["filters"].T[None]).reshape(-1, EMBEDDED)
        table = np.stack([np.bincount(chunks.ravel(), to_bytes[:, i], 256) for i in range(EMBEDDED)], axis=1)
        return {"bytes": table, "filters": np.einsum("tfd,tf->df", embedded, to_filters),
                "offsets": to_filters.sum(axis=0), "hidden": seen.T @ to_hidden,
                "hidden_offsets": to_hidden.sum(axis=0), "out": hidden.T @ margin,
                "out_offset": margin.sum(keepdims=True)}


def fit_quality(rows: Iterable[tuple[str | None, int]], passes: int = 8, batch: int = 64,
                rate: float = 0.01, seed: int = 5) -> QualityNet:
    """Fits on (text, label 0 or 1) rows by Adam, over whole texts.

    Without any rows the network keeps its first weights.
    """
    rows = list(rows)
    texts, labels = [_steps(text) for text, _ in rows], np.array([label for _, label in rows], np.float32)
    net, draw, step = QualityNet(seed), np.random.default_rng(seed), 0
    moment = {name: np.zeros_like(w) for name, w in net.weights.items()}
    spread = {name: np.zeros_like(w) for name, w in net.weights.items()}
    total = passes * -(-len(rows) // batch)
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), batch):
            some, step = order[at:at + batch], step + 1
            for name, slope in net.slopes([texts[i] for i in some], labels[some]).items():
                moment[name] = 0.9 * moment[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope ** 2
                move = moment[name] / (1 - 0.9 ** step) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-7)
                net.weights[name] = (net.weights[name] - rate * (1 - step / (total + 1)) * move).astype(np.float32)
    return net


def quality_score(spark: SparkSession, net: QualityNet) -> Callable[[str], Column]:
    """A column function: text column -> probability of label 1 from the whole text.

    A null or empty text is scored like a text of zero bytes.
    """
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [shared.value.score(batch.iloc[at:at + 256]) for at in range(0, len(batch), 256)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score
