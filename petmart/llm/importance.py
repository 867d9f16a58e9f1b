"""Draws the documents that look most like a target set, by importance resampling.

Words are hashed into buckets. A bucket's gain tells how much more often the
target uses it than all documents do, and a document's weight is the mean gain
of its words. Gumbel noise added to the weights makes the highest scores a draw
without replacement, in which a document's chance follows its weight.

Buckets are CRC-32 checksums, worked out for all words of a batch at once. The
checksum is linear in its input, so every byte adds a value that depends only on
the byte and on its distance from the end of the word. These values come from a
table and are combined with exclusive-or over each word, plus a constant for its
length. Words longer than the table are cut into blocks of its width, and the
value of each block is moved on by the blocks that follow it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petmart.llm.tasks import slices, stored, text_bytes

WIDTH = 64  # bytes of a word that the table covers
GROUP = 1 << 16  # blocks worked on at once
ALL_ONES = np.uint32(0xFFFFFFFF)
POLYNOMIAL = np.uint32(0xEDB88320)  # of CRC-32, lowest bit first

# lower-case letters, digits and all bytes of other scripts stay; everything else separates words
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _byte_values() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & np.uint32(1), values >> np.uint32(1) ^ POLYNOMIAL, values >> np.uint32(1))
    return values


def _position_table() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, and what the starting value becomes after each length."""
    last = _byte_values()

    def after_zero_byte(value):
        return last[value & np.uint32(255)] ^ value >> np.uint32(8)

    added, start = [last], [ALL_ONES]
    for _ in range(WIDTH):
        added.append(after_zero_byte(added[-1]))
        start.append(after_zero_byte(start[-1]))
    return np.array(added[:WIDTH]), np.array(start, np.uint32)


ADDED, STARTED = _position_table()


def _moved(value: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``value`` after the number of zero bytes that ``table`` stands for."""
    return (table[0][value & np.uint32(255)] ^ table[1][value >> np.uint32(8) & np.uint32(255)]
            ^ table[2][value >> np.uint32(16) & np.uint32(255)] ^ table[3][value >> np.uint32(24)])


def _block_values(raw: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - begins
    edges = np.cumsum(sizes)
    distance = np.repeat(edges, sizes) - np.arange(1, edges[-1] + 1)
    at = np.repeat(stops - 1, sizes) - distance
    return np.bitwise_xor.reduceat(ADDED[distance, raw[at]], edges - sizes)


def crc32_of_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``raw[start:end]`` for each span; spans may overlap, but none is empty."""
    if not len(starts):
        return np.empty(0, np.uint32)
    blocks = (ends - starts + WIDTH - 1) // WIDTH
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(starts)), blocks)
    later = first[span] + blocks[span] - 1 - np.arange(len(span))  # whole blocks between this one and the end
    stops = ends[span] - later * WIDTH
    begins = np.maximum(stops - WIDTH, starts[span])
    values = np.concatenate([_block_values(raw, begins[i:i + GROUP], stops[i:i + GROUP]) for i in range(0, len(span), GROUP)])
    values[first] ^= STARTED[(stops - begins)[first]]
    table = ADDED[WIDTH - 1:WIDTH - 5:-1]
    while later.any():
        odd = np.flatnonzero(later & 1)
        values[odd] = _moved(values[odd], table)
        table, later = _moved(table, table), later >> 1
    return np.bitwise_xor.reduceat(values, first) ^ ALL_ONES


def feature_buckets(texts: list[bytes], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of each run of up to ``max_words`` words, and the number of words of each text."""
    raw = np.frombuffer(b" ".join([*texts, b""]).translate(WORD_BYTES), np.uint8)
    word = np.concatenate([[False], raw != 32])
    edges = np.flatnonzero(word[1:] != word[:-1])  # each word starts and ends at one, as the last byte is a space
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    joined = raw[word[1:] | word[:-1]]  # words with one space after each
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(texts)), n_words)
    owners, found = [], []
    for more in range(max_words):
        whole = np.flatnonzero(owner[:len(owner) - more] == owner[more:])
        owners.append(owner[whole])
        found.append(crc32_of_spans(joined, starts[whole], (starts + sizes)[whole + more]) % buckets)
    return np.concatenate(owners), np.concatenate(found), n_words


def count_buckets(docs: DataFrame, text_col: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            found = feature_buckets([t or b"" for t in text_bytes(batch.column(0))], max_words, buckets)[1]
            total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for row in docs.select(text_col).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counted[row.bucket] = row.n
    return counted


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target uses a bucket, smoothed and rounded down."""
    size, all_features, wanted = len(everything), float(everything.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_features + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(everything.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, max_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` of each document with ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down."""
    names = ["n_words", "n_features", "weight"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, found, n_words = feature_buckets([t or b"" for t in text_bytes(batch.column(1))], max_words, len(gains))
            n = np.bincount(owner, minlength=batch.num_rows)
            total = np.bincount(owner, gains[found], batch.num_rows).astype(np.int64)
            values = [pa.array(v, pa.int64()) for v in (n_words, n, total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], names=["_id", *names])

    own = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = own.select("_id", *[F.lit(0).cast("long").alias(n) for n in names]).schema
    return own.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number, rounded down, that depends only on ``key`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10000,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those most like ``target`` first.

    Returns a row for every row of ``docs``: ``id_col``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; NULL if not drawn). Equal scores are drawn in
    order of ``id_col``. Join the ranks to ``docs`` for the texts. ``target`` holds
    its texts in ``text_col`` too.

    A NULL or empty text has no features, weight 0, and is never drawn. A NULL id
    counts as an empty one. Repeated rows are drawn each on their own. Without
    documents there are no rows; without a target text the gains only favour words
    that are rare in ``docs``.
    """
    gains = bucket_gains(count_buckets(docs, text_col, max_words, buckets), count_buckets(target, text_col, max_words, buckets))
    weighed = weigh_documents(docs, gains, max_words, id_col, text_col).withColumnRenamed(id_col, "_id")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("_id"), seed)), "scores")
    # weights and noise are thousandths of logarithms, so there are at most some hundred thousand different scores
    votes = sorted(scored.where(F.col("n_words") >= min_words).groupBy("score").count().collect(), reverse=True)
    drawn = percent * sum(n for _, n in votes) // 100
    better, places = 0, []
    for score, n in votes:
        if better >= drawn:
            break
        places.append((score, better))
        better += n
    lowest = places[-1][0] if places else None
    in_reach = F.coalesce((F.col("n_words") >= min_words) & (F.col("score") >= F.lit(lowest).cast("long")), F.lit(False))
    before = F.broadcast(docs.sparkSession.createDataFrame(places, "score long, better long"))
    place = F.col("better") + F.row_number().over(Window.partitionBy("score").orderBy("_id", "n_features"))
    columns = [F.col("_id").alias(id_col), "n_features", "weight", "score"]
    ranked = (scored.where(in_reach).join(before, "score").withColumn("place", place)
              .select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank")))
    return ranked.unionByName(scored.where(~in_reach).select(*columns, F.lit(None).cast("long").alias("rank")))
