"""Quality scores of documents from a kernel classifier over text statistics.

Random Fourier features turn a Gaussian kernel over a few statistics of each
text (shares of character classes, word lengths, repetition) into a linear
model.  Every partition sums its part of the normal equations, the driver adds
those sums and solves one small ridge system, and an isotonic fit on rows that
the ridge fit has not seen turns its output into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.llm.common import held_out, labelled_rows, map_slices, read_table, staged, texts

FEATURES = 256
MAX_FIT_ROWS = 60_000
RIDGE = 1e-3
ACCEPTED = 0.5
_LETTER, _UPPER, _DIGIT, _SPACE, _LINE, _SENTENCE, _SYMBOL = range(7)


@cache
def _classes() -> np.ndarray:
    """Character class of the code points below 2**16; those above count as symbols."""
    def kind(c: str) -> int:
        if c.isalpha():
            return _UPPER if c.isupper() else _LETTER
        if c.isdigit():
            return _DIGIT
        if c.isspace():
            return _LINE if c == "\n" else _SPACE
        return _SENTENCE if c in ".,;:?'" else _SYMBOL

    return np.array([kind(chr(i)) for i in range(2**16)], dtype=np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; null and empty texts give zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * 15
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    shares = np.bincount(_classes()[np.minimum(points, 2**16 - 1)], minlength=7) / len(points)
    lengths = np.fromiter(map(len, words), float, len(words))
    counts = Counter(words)
    n = len(words)
    return [*shares, math.log1p(n), lengths.mean(), lengths.std(), math.log1p(lengths.max()),
            math.log(len(counts)) / math.log(n + 1), max(counts.values()) / n,
            sum(map(eq, words, words[1:])) / n, math.log1p(n / (1 + text.count("\n")))]


def statistics(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``doc_id, row, features`` of every row; ``row`` is a number to tell rows apart, or null."""
    numbered = docs.select("doc_id", "text", (F.lit(None) if row is None else row).cast("long").alias("row"))
    return map_slices(texts(numbered, "row"), lambda rows: {
        "doc_id": rows.column("doc_id").to_pylist(), "row": rows.column("row"),
        "features": [text_statistics(t) for t in rows.column("text").to_pylist()]},
        "doc_id long, row long, features array<double>")


@dataclass
class KernelRidge:
    """A fitted model; ``weights`` is None if the labelled rows hold one class or none."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: tuple = (0.0, 1.0)
    values: tuple = (0.5, 0.5)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        z = np.clip((x - self.mean) / self.scale, -6, 6) @ self.directions + self.phases
        return np.hstack([np.cos(z) * math.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.zeros(len(x)) if self.weights is None else self.project(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), self.levels, self.values), 0, 1)


def _partition_sums(rows: DataFrame, summand) -> np.ndarray:
    """Sum of ``summand(x, y)`` over all rows: one array per partition reaches the driver."""
    def add(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + summand(np.vstack(batch["features"]), batch["label"].to_numpy(float))
        if np.ndim(total):
            import pandas as pd

            yield pd.DataFrame({"sums": [total.ravel()]})

    return np.sum([np.asarray(r.sums) for r in rows.mapInPandas(add, "sums array<double>").collect()] or [[0.0]], axis=0)


def fit(labelled: DataFrame, partitions: int = 12, seed: int = 7) -> KernelRidge:
    """Fit on ``features, label, fold`` (label 0 or 1); fold 0 calibrates, the others train.

    The driver receives ``partitions`` arrays of ``FEATURES`` squared numbers.
    """
    labelled = staged(labelled.repartition(partitions), "quality-labelled")
    train = labelled.where("fold > 0")
    sums = _partition_sums(train, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(0), (x * x).sum(0)]))
    n, positives = (sums[0], sums[1]) if len(sums) > 1 else (0, 0)
    d = len(text_statistics(None))
    mean, square = (sums[2:2 + d] / n, sums[2 + d:] / n) if n else (np.zeros(d), np.ones(d))
    rng = np.random.default_rng(seed)
    model = KernelRidge(mean, np.sqrt(np.maximum(square - mean**2, 1e-6)),
                        rng.normal(size=(d, FEATURES)) / math.sqrt(d), rng.uniform(0, 2 * math.pi, FEATURES))
    if not 0 < positives < n:
        share = positives / n if n else 0.5
        model.values = (share, share)
        return model

    def normal_equations(x, y):
        z = model.project(x)
        weight = np.where(y > 0, 0.5 / positives, 0.5 / (n - positives))[:, None]
        return np.hstack([(z * weight).T @ z, (z * weight).T @ y[:, None]])

    equations = _partition_sums(train, normal_equations).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE / FEATURES * np.eye(FEATURES + 1), equations[:, -1])
    scored = map_slices(labelled.where("fold = 0").select("features", "label"), lambda rows: {
        "features": model.raw(np.array(rows.column("features").to_pylist())),
        "label": rows.column("label").to_pylist()}, "features double, label double", rows=4096)
    if scored.select(F.count_distinct("label")).first()[0] == 2:
        steps = IsotonicRegression(featuresCol="features").fit(scored)
        model.levels, model.values = tuple(steps.boundaries), tuple(steps.predictions)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, row: Column | None = None) -> DataFrame:
    """``doc_id, held_out, score, predicted, row`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored).
    At most about ``max_fit_rows`` labelled rows outside the held-out third are
    used to fit.  Without labels of both classes every score is the share of
    good rows, or 0.5.  Null and empty texts are scored like others; repeated
    rows get equal scores.  ``row``, null by default, numbers the rows of ``docs``
    where ids may repeat.
    """
    features = staged(statistics(docs, row), "text-statistics")
    labelled = (labelled_rows(features, labels, "quality", max_fit_rows)
                .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5))))
    model = fit(labelled.select("features", "label", "fold"))
    scores = map_slices(features, lambda rows: {
        "doc_id": rows.column("doc_id").to_pylist(), "row": rows.column("row"),
        "score": model.score(np.array(rows.column("features").to_pylist()))}, "doc_id long, row long, score double", rows=4096)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"), "row")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, to leave junk out of a training corpus."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).drop("row")
