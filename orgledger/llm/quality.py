"""A quality classifier: boosted trees over statistics of a text, fitted on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

UPPER, LOWER, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(7)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, dtype=np.uint8)
    for kind, members in {
        UPPER: range(65, 91),
        LOWER: range(97, 123),
        DIGIT: range(48, 58),
        SPACE: b" \t\n\r\x0b\x0c",
        PUNCTUATION: b".,;:!?'\"()-",
        SYMBOL: b"#$%&*+/<=>@[\\]^_`{|}~",
    }.items():
        classes[list(members)] = kind
    return classes


CLASSES = _byte_classes()


def statistics(text: bytes | None) -> list[float]:
    """Numbers that describe how a text is written, whatever its language and subject."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    kinds = CLASSES[np.frombuffer(text, dtype=np.uint8)]
    share = np.bincount(kinds, minlength=7) / max(1, len(text))
    n = max(1, len(words))
    letters = max(share[UPPER] + share[LOWER], 1e-9)
    ends = np.bincount(kinds[:-1][kinds[1:] == SPACE], minlength=7) / n if len(text) else np.zeros(7)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        share[UPPER] / letters,
        *share[[UPPER, LOWER, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER]],
        ends[PUNCTUATION],
        ends[SYMBOL],
        text.count(b"!") / n,
        len(lines) / n,
        len(set(lines)) / max(1, len(lines)),
    ]


@dataclass(frozen=True)
class TreeModel:
    """Trees of one depth, node by node in arrays; children of node i are 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; infinite where a node has no split
    values: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least: float = 2.0) -> TreeModel:
    """Gradient boosting for a yes-or-no label, with splits sought in histograms.

    Each feature is cut at its quantiles into up to ``bins`` bins.  A node's best split is read
    from sums of gradients per bin.  ``least`` is the least weight of either side, ``penalty``
    shrinks the values of small leaves.  With one label only, or no rows, no tree is needed.
    """
    n, width = x.shape
    rate_of_1 = (y.sum() + 1) / (n + 2)
    base = float(np.log(rate_of_1 / (1 - rate_of_1)))
    inner, leaves = 2**depth - 1, 2**depth
    if not n or y.min() == y.max():
        trees = 0
    features, thresholds, values = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    if not trees:
        return TreeModel(base, features, thresholds, values)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(place, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for v in (gradient, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            gain = np.where((h >= least) & (h_all - h >= least), gain, 0).reshape(count, -1)
            for i, best in enumerate(gain.argmax(axis=1)):
                feature, cut = divmod(int(best), bins)
                if gain[i, best] > 1e-6 and cut < len(cuts[feature]):
                    features[t, first + i], thresholds[t, first + i] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (x[np.arange(n), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, leaves) for v in (gradient, weight))
        values[t] = rate * g / (h + penalty)
        total += values[t, leaf]
    return TreeModel(base, features, thresholds, values)


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([statistics(t) for t in batch], dtype=object)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> TreeModel:
    """Fit on documents (``doc_id``, ``text``) with a label (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labels are used, those first in the order of a hash of the id; only
    their texts' statistics reach the driver.  Null labels and labels without a document are
    left out.  Without any usable label the model gives every document 0.5.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    # max_rows bounds the size of this side
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", _statistics(F.col("text").cast("binary")).alias("x"))
    rows = labelled.toPandas().sort_values(["doc_id", "quality"])
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(statistics(None)))
    return fit_trees(x, rows["quality"].to_numpy(dtype=float))


def quality_score(text: Column, model: TreeModel) -> Column:
    """How likely each text has label 1, from 0 to 1; null and empty texts have a score too."""

    @F.pandas_udf(DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.predict(np.array([statistics(t) for t in batch], dtype=float).reshape(len(batch), len(statistics(None)))))

    return score(text.cast("binary"))
