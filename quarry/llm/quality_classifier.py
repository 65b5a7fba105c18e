"""A quality classifier over document statistics, trained from labelled documents.

Random Fourier features turn a linear model into one with a Gaussian kernel.  The normal
equations of the ridge regression are sums over rows, so each partition adds up its own and
only these small matrices are combined.  Isotonic regression then turns the model's output
into the share of good documents among those with that output, from scores that each half of
the rows gets from the other half's model.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

N_FEATURES = 192            # random Fourier features
KERNEL_WIDTH = 3.0          # in standard deviations of the statistics
RIDGE = 1e-3                # penalty for each training row
REJECT_BELOW = 0.3
_BINS = 2000                # of raw scores, for the calibration
_RAW_RANGE = (-1.0, 2.0)

# Byte classes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 line break,
# 6 full stop and comma, 7 other punctuation, 8 symbols, 9 part of a non-ASCII character.
_CLASSES = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f",
                                    b"\n", b".,", b"!?;:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"), start=1):
    _CLASSES[list(_members)] = _number
_CLASSES[128:] = 9
N_STATISTICS = 17


def text_statistics(text: str) -> list[float]:
    """Length, shares of the byte classes, and repetition of words and lines in one text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = np.bincount(_CLASSES[raw], minlength=10) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    again = sum(map(operator.eq, words, words[1:])) / n
    capitals = sum(map(str.isupper, words)) / n
    distinct = len(set(words))
    return [np.log1p(len(words)), len(text) / n if words else 0.0, *np.sqrt(shares), again, capitals,
            np.log1p(distinct) / np.log1p(n), len(set(lines)) / len(lines), distinct / min(n, 1000)]


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=np.float64).reshape(len(texts), N_STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, weights of the Fourier features, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability (0 to 1) that documents with these statistics are good."""
        raw = fourier_features(statistics, self.mean, self.scale) @ self.weights
        return np.interp(raw, *self.curve)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(20)
    directions = rng.normal(scale=1 / KERNEL_WIDTH, size=(N_STATISTICS, N_FEATURES))
    phases = rng.uniform(0, 2 * np.pi, N_FEATURES)
    scaled = np.clip((statistics - mean) / scale, -6, 6)
    waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / N_FEATURES)
    return np.hstack([waves, np.ones((len(statistics), 1))])


def _sum_of_parts(rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """Sum ``part`` (an array of ``size`` numbers) over all rows: by batch, by partition, by
    groups of partitions, and last on the driver."""
    def add(batches: Iterator[pd.DataFrame], of: Callable[[pd.DataFrame], np.ndarray] = part) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += of(batch)
        yield pd.DataFrame({"total": [total]})

    again = lambda batches: add(batches, lambda batch: np.sum(np.stack(batch["total"].to_numpy()), axis=0))
    sums = rows.mapInPandas(add, "total array<double>")
    groups = max(1, int(np.sqrt(rows.rdd.getNumPartitions())))
    parts = sums.repartition(groups).mapInPandas(again, "total array<double>").collect()
    return np.sum([p.total for p in parts], axis=0) if parts else np.zeros(size)


def isotonic(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Non-decreasing means of consecutive groups that fit ``sums / weights`` best."""
    blocks: list[list[float]] = []
    for weight, total in zip(weights, sums):
        blocks.append([weight, total, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            weight, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + weight, blocks[-1][1] + total, blocks[-1][2] + n]
    return np.repeat([b[1] / b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    All labelled rows take part.  Labels are joined to the statistics, not to the texts; several
    labels of one document count as their mean.  Without any label every score is 1.
    """
    statistics = F.pandas_udf(lambda texts: pd.Series(list(_statistics(texts))), "array<double>")
    marks = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    checkpoint_root(docs.sparkSession)
    rows = (docs.select("doc_id", statistics(whole_text("text")).alias("x")).join(marks, "doc_id")
            .select("x", "quality", (F.abs(F.xxhash64("doc_id")) % 2).alias("half")).checkpoint())
    x_of = lambda batch: np.stack(batch["x"].to_numpy())
    moments = _sum_of_parts(rows, lambda b: np.concatenate([[len(b)], x_of(b).sum(0), (x_of(b) ** 2).sum(0)]), 1 + 2 * N_STATISTICS)
    if not moments[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(N_FEATURES + 1), (np.array([0.0]), np.array([1.0])))
    mean = moments[1:1 + N_STATISTICS] / moments[0]
    scale = np.sqrt(np.maximum(moments[1 + N_STATISTICS:] / moments[0] - mean ** 2, 1e-6))
    size = N_FEATURES + 1

    def equations(batch: pd.DataFrame) -> np.ndarray:
        z, out = fourier_features(x_of(batch), mean, scale), []
        for half in (0, 1):
            own = (batch["half"] == half).to_numpy()
            out += [[own.sum()], (z[own].T @ z[own]).ravel(), z[own].T @ batch["quality"].to_numpy()[own]]
        return np.concatenate(out)

    sums = _sum_of_parts(rows, equations, 2 * (1 + size * size + size)).reshape(2, -1)

    def solve(total: np.ndarray) -> np.ndarray:
        penalty = np.eye(size) * (RIDGE * total[0] + 1e-2)
        return np.linalg.solve(total[1:1 + size * size].reshape(size, size) + penalty, total[1 + size * size:])

    other = [solve(sums[1]), solve(sums[0])]        # each half is scored by the other's model
    edges = np.linspace(*_RAW_RANGE, _BINS + 1)[1:-1]

    def histogram(batch: pd.DataFrame) -> np.ndarray:
        z, half = fourier_features(x_of(batch), mean, scale), batch["half"].to_numpy()
        at = np.digitize(np.where(half == 0, z @ other[0], z @ other[1]), edges)
        return np.concatenate([np.bincount(at, minlength=_BINS), np.bincount(at, batch["quality"].to_numpy(), minlength=_BINS)])

    counts, good = _sum_of_parts(rows, histogram, 2 * _BINS).reshape(2, -1)
    full = np.flatnonzero(counts)
    centres = np.linspace(*_RAW_RANGE, 2 * _BINS + 1)[1::2]
    return QualityModel(mean, scale, solve(sums.sum(0)), (centres[full], isotonic(counts[full], good[full])))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that ``text`` is good; null counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(model.score(_statistics(texts))), "double")(whole_text(text))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are not learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` (1: keep, 0: reject) to ``docs``.

    Existing columns of these names are replaced.  Every row of ``docs`` keeps its row, with a
    null id or an empty text too.
    """
    model = fit_quality(docs.filter(~held_out(docs["doc_id"])), labels)
    scored = docs.withColumns({"held_out": held_out(docs["doc_id"]), "score": quality_score(model, docs["text"])})
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_documents(docs, read_table(spark, root, "labels")).select("doc_id", "held_out", "score", "predicted")
