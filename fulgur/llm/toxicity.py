"""Toxicity classifier that a neutral mention of a group does not move.

A logistic model over words and word beginnings, fitted with a counterfactual
penalty: labelled texts are repeated with their identity terms swapped for
others of the same set, or with a term inserted where they have none, and the
squared difference of the two scores is part of the loss.  Weights on the
terms themselves are thereby driven out, which lowers false positives on texts
that merely name a group.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Sets of terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs"),
)
PREFIXES = (3, 4, 5, 6)
_EDGES = ".,;:!?\"'()[]{}*#$%&|-_"


def features(word: str) -> list[str]:
    """A lower-case word without punctuation at its edges, and its beginnings."""
    word = word.strip(_EDGES)
    return [word] + [word[:n] + "~" for n in PREFIXES if len(word) > n] if word else []


def _text_features(text: str | None) -> set[str]:
    return {f for word in set((text or "").lower().split()) for f in features(word)}


def counterfactual(text: str, terms: tuple[tuple[str, ...], ...], rng: random.Random) -> str:
    """The text with its identity terms swapped, or with one inserted if it has none."""
    group_of = {term: group for group in terms for term in group}
    words = text.lower().split()
    swapped = [rng.choice([t for t in group_of[bare] if t != bare]) if (bare := w.strip(_EDGES)) in group_of else w
               for w in words]
    if swapped == words:
        swapped.insert(rng.randint(0, len(words)), rng.choice(list(group_of)))
    return " ".join(swapped)


@dataclass
class ToxicityModel:
    """Weights by feature; a text's score depends on which features it has."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def scorer(self):
        """text -> score from 0 to 1; remembers what each word adds."""
        weights, known = self.weights, {}

        def found(word: str) -> tuple[str, ...]:
            if len(known) > 500_000:
                known.clear()
            out = known[word] = tuple(f for f in features(word) if f in weights)
            return out

        def score(text: str | None) -> float:
            present = set()
            for word in set((text or "").lower().split()):
                own = known.get(word)
                present.update(found(word) if own is None else own)
            margin = self.bias + sum(weights[f] for f in sorted(present))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))

        return score


def fit_toxicity(rows: Iterable[tuple[str | None, int]], terms=IDENTITY_TERMS, n_features: int = 4096,
                 min_texts: int = 5, steps: int = 400, ridge: float = 1e-4,
                 counterfactual_weight: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fits on (text, label 0 or 1) rows.

    Features that fewer than ``min_texts`` texts have, or that barely tell the
    classes apart, are left out; at most ``n_features`` stay.  Without rows of
    both classes every text gets the share of label 1 (0 without any rows).
    """
    rows = [(text or "", int(label)) for text, label in rows]
    labels = np.array([label for _, label in rows], np.float64)
    positives = labels.sum()
    if not 0 < positives < len(rows):
        return ToxicityModel(30.0 if positives else -30.0)
    rng = random.Random(seed)
    counts = (Counter(), Counter())
    for text, label in rows:
        counts[label].update(_text_features(text))

    def apart(f: str) -> float:
        """How far the feature's share in toxic texts is from that in others, in deviations."""
        a, b = counts[1][f] / positives, counts[0][f] / (len(rows) - positives)
        share = (counts[1][f] + counts[0][f]) / len(rows)
        return abs(a - b) / math.sqrt(share * (1 - share) * (1 / positives + 1 / (len(rows) - positives)) + 1e-12)

    swapped_terms = {f for group in terms for term in group for f in features(term)}
    candidates = [f for f in counts[0].keys() | counts[1].keys()
                  if counts[0][f] + counts[1][f] >= min_texts]
    ranked = sorted(((apart(f), f) for f in candidates), reverse=True)
    vocabulary = [f for distance, f in ranked[:n_features] if distance > 4]
    vocabulary += sorted(swapped_terms.intersection(candidates).difference(vocabulary))
    number = {f: i for i, f in enumerate(vocabulary)}

    def sparse(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """(text's row, feature's number) of all features in the vocabulary."""
        found = [np.array([number[f] for f in _text_features(text) if f in number], np.int32) for text in texts]
        return np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found)

    r, c = sparse(text for text, _ in rows)
    r2, c2 = sparse(counterfactual(text, terms, rng) for text, _ in rows)
    n, size = len(rows), len(vocabulary)
    balance = np.where(labels == 1, n / (2 * positives), n / (2 * (n - positives)))
    w, bias = np.zeros(size), 0.0
    moment, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(r, w[c], n)
        other = bias + np.bincount(r2, w[c2], n)
        p, q = (1 / (1 + np.exp(-np.clip(m, -30, 30))) for m in (margin, other))
        gap = 2 * counterfactual_weight * (p - q) / n
        own = balance * (p - labels) / n + gap * p * (1 - p)
        theirs = -gap * q * (1 - q)
        slope = np.append(np.bincount(c, own[r], size) + np.bincount(c2, theirs[r2], size) + ridge * w,
                          own.sum() + theirs.sum())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        move = 0.05 * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), {f: float(w[i]) for f, i in number.items()})


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: text column -> score from 0 to 1 over the whole text.

    A null or empty text has no features and gets the score of the bias.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for batch in texts:
            yield batch.map(of)

    return score
