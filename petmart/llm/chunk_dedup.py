"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text and ends a chunk at words where its value
allows it, about every sixth word. The hash sees only the last 16 bytes, so the
same passage is cut at the same words wherever it stands, whatever was inserted
before it. From every chunk on, as many chunks as make up ``min_words`` words
form one variable chunk, and the digests of these are compared over all
documents. So each word that is removed lies in a run of at least ``min_words``
words that one other document holds in the same order.

The document with the smallest id keeps a repeated chunk whole; the others lose it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.tasks import add_columns, stored, text_bytes, unused_name, without

WORDS_PER_CUT = 6
MIN_WORDS = 25
LAST_ID = (1 << 63) - 1

GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Chunks:
    """The overlapping chunks of a text: ``digests``, and the pieces ``first`` to ``end`` (exclusive) that each covers.

    Pieces lie between neighbouring cuts; ``bounds`` tells where they start in
    the text, and ``words`` how many words each has. Pieces are whole words;
    white space counts as one space, whatever it is.
    """

    def __init__(self, text: bytes, min_words: int):
        raw = np.frombuffer(text, np.uint8)
        space = IS_SPACE[raw]
        kept = ~space
        kept[1:] |= ~space[:-1]  # a word's bytes and the white space that ends it
        at = np.flatnonzero(kept)
        self.bounds, self.words = np.array([len(text)]), np.empty(0, np.int64)
        self.first = self.end = self.digests = np.empty(0, np.int64)
        if space.all():
            return
        plain = np.where(space, np.uint8(32), raw)[at]
        value = GEAR[plain]
        for step in (1, 2, 4, 8):
            value[step:] = value[step:] + (value[:-step] << np.uint32(step))
        ends = np.flatnonzero(plain[1:] == 32)  # last byte of each word but the last
        cuts = ends[(value[ends] >> np.uint32(16)) % WORDS_PER_CUT == 0] + 2
        starts = np.concatenate([[0], cuts[cuts < len(plain)]])
        before = np.append(np.searchsorted(ends, starts), len(ends) + (plain[-1] != 32))  # words before each piece
        self.bounds, self.words = np.append(at[starts], len(text)), np.diff(before)
        end = np.searchsorted(before, before[:-1] + min_words)
        self.first = np.flatnonzero(end < len(before))
        self.end = end[self.first]
        joined, stops = plain.tobytes().rstrip(), np.append(starts[1:] - 1, len(plain))
        self.digests = np.array([xxhash.xxh64_intdigest(joined[i:j]) for i, j in
                                 zip(starts[self.first].tolist(), stops[self.end - 1].tolist())], np.uint64).view(np.int64)

    def covered(self, digests: np.ndarray) -> np.ndarray:
        """Whether each piece lies in a chunk with one of ``digests``."""
        chosen = np.isin(self.digests, digests)
        edges = np.zeros(len(self.bounds), np.int64)
        np.add.at(edges, self.first[chosen], 1)
        np.add.at(edges, self.end[chosen], -1)
        return np.cumsum(edges)[:-1] > 0


def remove_repeats(text: bytes, elsewhere: np.ndarray, kept_here: np.ndarray, min_words: int) -> tuple[bytes, int]:
    """``text`` without its chunks that stand ``elsewhere``, and the words removed.

    What also belongs to a chunk that is ``kept_here`` stays.
    """
    chunks = Chunks(text, min_words)
    gone = chunks.covered(elsewhere) & ~chunks.covered(kept_here)
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    left, out = 0, []
    for first, end in edges.reshape(-1, 2):
        out.append(text[left:chunks.bounds[first]])
        left = chunks.bounds[end]
    return b"".join([*out, text[left:]]), int(chunks.words[gone].sum())


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, and ``removed_words`` (long).

    Every row stays, with an empty text if all of it stands elsewhere. Rows with
    one id count as one document, and rows without an id as one that comes last.
    Passages repeated only inside a document stay. A NULL text stays NULL. Where
    an earlier and a later document hold neighbouring parts of a passage, up to
    ``min_words`` words beside the cut may stay in both, so that the later
    one's part remains whole.
    """
    key, own = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)), unused_name(docs, "_key")
    digests = stored(add_columns(docs.select(key.alias("_key"), F.col(text_col)), text_col,
                                 lambda: lambda text: (np.unique(Chunks(text, min_words).digests),),
                                 "digests array<long>", keep=["_key"]), "chunks")
    found = digests.select("_key", F.explode("digests").alias("digest"))
    # a table of its own, so that Spark can split the rows of a very common chunk over several tasks of the join
    shared = stored(found.groupBy("digest").agg(F.min("_key").alias("keeper"), F.max("_key").alias("last"))
                    .where("keeper < last").select("digest", "keeper"), "shared_chunks")
    known = (found.join(shared, "digest").groupBy(F.col("_key").alias(own))  # no more than the document's own chunks
             .agg(F.collect_set(F.when(F.col("_key") > F.col("keeper"), F.col("digest"))).alias("_elsewhere"),
                  F.collect_set(F.when(F.col("_key") == F.col("keeper"), F.col("digest"))).alias("_kept_here"))
             .where(F.size("_elsewhere") > 0))
    return _cut(docs.withColumn(own, key).join(known, own, "left").drop(own), text_col, min_words)


def _cut(docs: DataFrame, text_col: str, min_words: int) -> DataFrame:
    names = without(docs.columns, "_elsewhere", "_kept_here", "removed_words")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, elsewhere, kept_here in zip(text_bytes(batch.column(text_col)), batch.column("_elsewhere"), batch.column("_kept_here")):
                new, n = text, 0
                if text and elsewhere.is_valid:
                    new, n = remove_repeats(text, elsewhere.values.to_numpy(), kept_here.values.to_numpy(), min_words)
                texts.append(new)
                removed.append(n)
            columns = {n: batch.column(n) for n in names}
            columns[text_col] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns | {"removed_words": pa.array(removed, pa.int64())})

    schema = docs.select(*names, F.lit(0).cast("long").alias("removed_words")).schema
    return docs.select(*names, "_elsewhere", "_kept_here").mapInArrow(run, schema)
