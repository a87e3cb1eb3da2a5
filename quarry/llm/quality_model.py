"""Score documents by quality with histogram gradient-boosted trees.

The trees see statistics of a document's text, never its language, source or
id.  They are trained on a bounded sample of labelled documents, over feature
values sorted into histogram bins, and stored as flat arrays, one full binary
tree per row, so a batch of documents walks each tree in a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import weighted_sample
from quarry.llm.statistics import text_statistics

FEATURES = ("log_words", "word_length", "words_per_line", "symbol_share", "repeated_lines", "repeated_words", "echoed_words")
# Different labelled statistics that training uses at most, the first by a hash.
MOST_LABELS = 50_000


def features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the features of each text; null and empty texts have zeros."""
    per = lambda part, whole: (F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("double")
    return text_statistics(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).select(
        "doc_id",
        F.log1p("n_words").alias("log_words"),
        per("word_chars", "n_words").alias("word_length"),
        per("n_words", "n_lines").alias("words_per_line"),
        per("n_symbols", "word_chars").alias("symbol_share"),
        per("n_dup_lines", "n_lines").alias("repeated_lines"),
        per("n_repeat_words", "n_words").alias("repeated_words"),
        per("n_echo_words", "n_words").alias("echoed_words"),
    )


@dataclass
class Trees:
    """Full binary trees in arrays: node ``i`` has children ``2i+1`` and ``2i+2``, leaves come last."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        total, rows, inner = np.full(len(x), self.start), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost trees for labels 0 and 1 by second-order steps on the logistic loss; a row counts ``weight`` times."""
    weight = np.ones(len(y)) if weight is None else weight
    inner, share = 2**depth - 1, np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3) if len(y) else 0.5
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if len(y) else []
    binned = [np.searchsorted(e, column) for e, column in zip(edges, x.T)]
    start = float(np.log(share / (1 - share)))
    score, made = np.full(len(y), start), []
    for _ in range(trees if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-score))
        slope, bend = weight * (y - p), weight * p * (1 - p)
        # A node without a useful split sends every row left.
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, (e, b) in enumerate(zip(edges, binned)):
                at = (node - first) * (bins + 1) + b
                g, h = (np.bincount(at, w, width * (bins + 1)).reshape(width, -1).cumsum(1) for w in (slope, bend))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, : len(e)]
                if not len(e):
                    continue
                cut = gain.argmax(1)
                better = gain[np.arange(width), cut] > best
                best = np.where(better, gain.max(1), best)
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = e[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        score = score + value[leaf]
        made.append((feature, threshold, value))
    parts = [np.array(p) for p in zip(*made)] if made else [np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1))]
    return Trees(start, *parts)


def fit(labelled: DataFrame, most: int = MOST_LABELS) -> Trees:
    """Train on rows with features and a ``label`` of 0 or 1; other labels are left out.

    At most ``most`` different rows are used, each weighted by how often it
    occurs.  Without labels every score is one half,
    with labels of one kind only every score is near that kind.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select(*FEATURES, F.col("label").cast("int").alias("label"))
    sample = weighted_sample(rows, most).toPandas()
    return train(*(sample[c].to_numpy(float) for c in (list(FEATURES), "label", "weight")))


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """Add ``score``, between 0 and 1 and higher for better documents, to rows with features."""

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.column_stack([c.to_numpy(float) for c in columns])))

    return docs.withColumn("score", probability(*FEATURES))
