"""Toxicity scores from a linear classifier over character n-grams.

The n-grams of a text are counted in hash buckets and taken as rates per 1,000
characters, so long texts don't score higher for their length. Each bucket is
scaled by its naive Bayes log-count ratio, the logarithm of how much likelier
toxic texts hold it, and a logistic regression learns the weights.

Counting runs in Spark. Only the selected buckets of a bounded sample of
labelled texts reach the Spark driver, where the regression is fitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.tasks import add_columns, stored, text_bytes

SIZES = (4, 5, 6)
BUCKET_BITS = 20
BLOCK_CHARS = 1 << 20
SAMPLE_ROWS = 6000
SAMPLE_TASKS = 8
FEATURES = 5000
MIN_TEXTS = 3
THRESHOLD = 0.7

_NEXT_CHAR, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def characters(text: bytes) -> np.ndarray:
    """Code points of the lower-case text, each run of white space as one space, and one at both ends."""
    words = text.decode("utf-8", "replace").lower().split()
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4")


def ngram_buckets(chars: np.ndarray) -> Iterator[np.ndarray]:
    """The buckets of all n-grams, repeats included, a block of the text at a time."""
    for first in range(0, len(chars), BLOCK_CHARS):
        block = chars[first:first + BLOCK_CHARS + max(SIZES) - 1].astype(np.uint64)
        code = block
        for size in range(2, max(SIZES) + 1):
            if len(block) < size:
                break
            code = code[:len(block) - size + 1] * _NEXT_CHAR + block[size - 1:]
            if size in SIZES:
                mixed = (code[:BLOCK_CHARS] + np.uint64(size)) * _SPREAD
                yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each n-gram bucket, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        chars = characters(text)
        total = sum(float(self.weights[b].sum(dtype=np.float64)) for b in ngram_buckets(chars))
        return float(_sigmoid(total * 1000 / len(chars) + self.bias))


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled ids, taken by the hash of the id.

    Labels that are NULL or have no id are ignored; an id labelled both ways
    counts as toxic. Without texts of both labels every text scores 0.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("label", "text").repartition(SAMPLE_TASKS), "labelled")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -50.0)
    ratio = ((F.col("toxic") + 1) / (sizes[1] + 2)) / ((F.col("other") + 1) / (sizes[0] + 2))
    counts = sample.mapInArrow(_texts_with_bucket, "bucket long, toxic long, other long")
    ratios = (counts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where(F.col("toxic") + F.col("other") >= MIN_TEXTS).select("bucket", F.log(ratio).alias("ratio"),
                                                                         F.sqrt(F.col("toxic") + F.col("other")).alias("support"))
              .orderBy(F.desc(F.abs("ratio") * F.col("support")), "bucket").limit(FEATURES).collect())
    if not ratios:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -50.0)
    buckets = np.array([r.bucket for r in ratios])
    return _regression(sample, buckets, np.array([r.ratio for r in ratios]))


def _texts_with_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, how many toxic and other texts of this task hold it."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), text_bytes(batch.column("text"))):
            held = np.zeros(1 << BUCKET_BITS, bool)
            for buckets in ngram_buckets(characters(text or b"")):
                held[buckets] = True
            counts[label] += held
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1, used]), pa.array(counts[0, used])],
                                     names=["bucket", "toxic", "other"])


def _regression(sample: DataFrame, buckets: np.ndarray, ratios: np.ndarray, steps: int = 200, rate: float = 0.05,
                penalty: float = 1e-3) -> ToxicityModel:
    """Logistic regression on the scaled rates of the selected buckets, both labels weighing the same."""
    place = np.full(1 << BUCKET_BITS, -1)
    place[buckets] = np.arange(len(buckets))

    def rates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column("text")):
                chars, count = characters(text or b""), np.zeros(len(buckets))
                for found in ngram_buckets(chars):
                    count += np.bincount((at := place[found])[at >= 0], minlength=len(buckets))
                used = np.flatnonzero(count)
                rows.append((used, count[used] * 1000 / len(chars)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float64()))], names=["label", "used", "rates"])

    rows = sample.mapInArrow(rates, "label int, used array<long>, rates array<double>").toArrow()
    label, used = rows.column("label").to_numpy(), rows.column("used").combine_chunks()
    text = np.repeat(np.arange(len(label)), np.diff(used.offsets.to_numpy()))
    column = used.flatten().to_numpy()
    value = rows.column("rates").combine_chunks().flatten().to_numpy() * ratios[column]
    share = np.where(label == 1, 1 / max(1, (label == 1).sum()), 1 / max(1, (label == 0).sum())) / 2

    weights, bias, mean, square = np.zeros(len(buckets)), 0.0, np.zeros(len(buckets)), np.zeros(len(buckets))
    for step in range(1, steps + 1):  # Adam
        miss = (_sigmoid(np.bincount(text, value * weights[column], len(label)) + bias) - label) * share
        slope = np.bincount(column, value * miss[text], len(buckets)) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        bias -= 0.5 * miss.sum()
    full = np.zeros(1 << BUCKET_BITS, np.float32)
    full[buckets] = weights * ratios
    return ToxicityModel(full, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from ``threshold`` on).

    A NULL text scores as an empty one. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per bucket, 4 MB
    scored = add_columns(docs, text_col, lambda: lambda text: (shared.value.score(text),), "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
