"""Text quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one per chosen pair
of features. Cyclic boosting fits them: each round visits every feature in
turn and adds a small step in the direction of a shallow tree on that feature
alone. Scoring cuts the features into bins and adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import read_table

# Most labelled rows that a model learns from; the choice follows a hash of the id.
TRAINING_ROWS = 40_000
ACCEPTED_SCORE = 0.3
HELD_OUT_FOLDS = 5

FEATURES = (
    "log_bytes", "word_length", "upper", "digits", "symbols", "other_bytes", "sentence_ends",
    "distinct_words", "distinct_lines", "words_per_line", "symbol_endings", "repeated_words",
)
SENTENCE_MARKS = b".,;:?'\"()-"

BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 120
PAIR_ROUNDS = 40
STEP = 0.15
SMOOTHING = 5.0


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: 0 white space, 1 lower case, 2 upper case, 3 digit, 4 sentence mark, 5 symbol, 6 not ASCII."""
    kinds = np.full(256, 5, np.uint8)
    kinds[[*b" \t\n\r\v\f"]] = 0
    kinds[ord("a"):ord("z") + 1], kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1] = 1, 2, 3
    kinds[[*SENTENCE_MARKS]] = 4
    kinds[128:] = 6
    return kinds


KINDS = _byte_kinds()


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; null counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(KINDS[data], minlength=7)
    size, letters = max(1, len(data)), max(1, counts[1] + counts[2])
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [
        np.log1p(len(data)), counts[1:].sum() / n, counts[2] / letters, counts[3] / size, counts[5] / size,
        counts[6] / size, text.count(".") / n, len(set(words)) / n, len(set(lines)) / len(lines),
        n / len(lines), sum(not w[-1].isalnum() and w[-1] not in ".,;:?'\")" for w in words) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of a fitted model."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[_bin(self.edges[j], x[:, j])]
        for (a, b), table in self.pair_tables.items():
            total += table[_bin(self.pair_edges[a], x[:, a]), _bin(self.pair_edges[b], x[:, b])]
        return _sigmoid(total)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _bin(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, side="right")


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return gradient.sum() / (weight.sum() + SMOOTHING)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut between bins (0: none)."""
    if len(gradient) < 2:
        return 0.0, 0
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTHING)
    gain -= g[-1] ** 2 / (w[-1] + SMOOTHING)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value per bin of a tree of at most two levels on one feature."""
    cuts = [0, len(gradient)]
    _, root = _best_cut(gradient, weight)
    if root:
        left, right = _best_cut(gradient[:root], weight[:root])[1], _best_cut(gradient[root:], weight[root:])[1]
        cuts = sorted({0, left, root, root + right, len(gradient)})
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = _leaf(gradient[a:b], weight[a:b])
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and value per cell of a tree that cuts the first feature once and each half by the second."""
    best, out = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        value, gain = np.empty_like(gradient), 0.0
        for half in (slice(0, cut), slice(cut, None)):
            g, w = gradient[half].sum(0), weight[half].sum(0)
            at = _best_cut(g, w)[1]
            for part in (slice(0, at), slice(at, None)):
                value[half, part] = leaf = _leaf(g[part], w[part])
                gain += leaf * g[part].sum()
        if gain > best:
            best, out = gain, value
    return best, out


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit features ``x`` to labels ``y`` of 0 and 1; without both labels the score is constant."""
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    model = AdditiveModel([], base, [], [], {})
    if not 0 < y.sum() < len(y):
        return model
    columns = range(x.shape[1])
    model.edges, model.pair_edges = ([_edges(x[:, j], n) for j in columns] for n in (BINS, PAIR_BINS))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [_bin(model.edges[j], x[:, j]) for j in columns]
    total = np.full(len(y), base)
    for _ in range(ROUNDS):
        for j in columns:
            p, size = _sigmoid(total), len(model.tables[j])
            step = STEP * _shallow_tree(np.bincount(bins[j], y - p, size), np.bincount(bins[j], p * (1 - p), size))
            model.tables[j] += step
            total += step[bins[j]]

    coarse = [_bin(model.pair_edges[j], x[:, j]) for j in columns]

    def fit(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        cell, p = coarse[a] * shape[1] + coarse[b], _sigmoid(total)
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return *_pair_tree(*sums), cell

    usable = [j for j in columns if len(model.pair_edges[j])]
    chosen = sorted(combinations(usable, 2), key=lambda ab: -fit(*ab)[0])[:PAIRS]
    for _ in range(PAIR_ROUNDS):
        for a, b in chosen:
            _, values, cell = fit(a, b)
            model.pair_tables[a, b] = model.pair_tables.get((a, b), 0) + STEP * values
            total += STEP * values.ravel()[cell]
    return model


def held_out(id_column: Column, folds: int = HELD_OUT_FOLDS) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text is a multiple of ``folds``."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to at most ``max_rows`` labelled rows that are not :func:`held_out`.

    Only the text's features enter the model. Rows without a label or id are
    passed over. The chosen ids, and the features of their rows, are the only
    data that reach the driver process.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
    # The smallest hashes are chosen. Most others go before the sort, so that it stays small.
    likely = min(1.0, (1.2 * max_rows + 1000) / max(1, known.select("id").distinct().count()))
    known = known.where(F.xxhash64("id").cast("double") <= (2 * likely - 1) * 2.0**63)
    chosen = known.groupBy("id").agg(F.max("y").alias("y")).orderBy(F.xxhash64("id"), "id").limit(max_rows)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "y", features("content").alias("x")).toPandas()
    rows = rows.sort_values("id", kind="stable")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit_additive_model(x, rows["y"].to_numpy(float))


def quality_score(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> Column:
    """A score from 0 to 1 for each whole text of ``docs``; null and empty texts are scored as empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
            yield pd.Series(shared.value.scores(x))

    return score(docs[text_col])


def with_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with :func:`quality_score` as ``score_col``, which replaces a column of that name."""
    return docs.withColumn(score_col, quality_score(docs, model, text_col))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
