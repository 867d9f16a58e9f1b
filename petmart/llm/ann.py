"""Nearest neighbours through a permutation index.

A vector is represented by its nearest pivots in order. Vectors that see the
pivots in a similar order lie close together. The index is cut into blocks, and
each block posts its vectors in one inverted file per pivot, with the place that
the pivot takes. A query reads the files of its own nearest pivots only, ranks
the vectors by the footrule distance of the two orders, and compares the best
share of the block with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.llm.tasks import stored

PIVOTS = 256
NEAREST_PIVOTS = 64
BLOCK_ROWS = 16384
QUERY_ROWS = 1024
RERANK_SHARE = 0.2  # of every block, so that recall doesn't fall as a table grows
RERANK_LEAST = 1024  # small blocks are compared whole


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without NULL ids and vectors that are NULL, zero, or hold a NULL or non-finite component.

    Of rows that repeat an id the smallest vector stays.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", pivots: int = PIVOTS, share: float = RERANK_SHARE) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Columns: ``query_id, rank`` (from 1), ``id_col``, ``score`` (double). Equal
    scores go to the smaller id, and a query's own id is no candidate. See
    ``usable_vectors`` for rows that take no part; all others are indexed. The
    pivots are a sample of ``pivots`` vectors. ``share`` of each block, and at
    least RERANK_LEAST vectors, are compared exactly.
    """
    base = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    spark = base.sparkSession
    chosen = base.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").toArrow().column(0)
    if not len(chosen):
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    shared = spark.sparkContext.broadcast(np.array(chosen.to_pylist()))
    blocks = max(1, -(-base.count() // BLOCK_ROWS))
    index = _blocks(base, blocks).withColumnRenamed("block", "index_block")
    asked = usable_vectors(queries, id_col, vector_col)
    # the stated queries, in blocks, meet every block of the index
    batches = (_blocks(asked, F.ceil(F.lit(asked.count()) / QUERY_ROWS)).drop("block")
               .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("index_block")))

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in rows:
            for row in range(batch.num_rows):
                ids, found, query_ids, asked_for = (batch.column(c)[row].values.to_numpy() for c in range(4))
                if last is None or not np.array_equal(last.all_ids, ids):
                    last = IndexBlock(ids, found.reshape(len(ids), -1), shared.value)
                yield last.search(query_ids, asked_for.reshape(len(query_ids), -1), k, share)

    found = (index.join(batches, "index_block").select("ids", "vectors", "query_ids", "query_vectors")
             .mapInArrow(run, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _blocks(vectors: DataFrame, count) -> DataFrame:
    """Rows (block, ids, vectors) of about equal size; the vectors of a block lie in one array."""
    count = count if not isinstance(count, int) else F.lit(count)
    rows = F.collect_list(F.struct("id", "vector"))
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), count).cast("long").alias("block")).agg(rows.alias("rows"))
            .select("block", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors")))


class IndexBlock:
    """The inverted files of one block. Equal vectors are posted once and share their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids)
        self.all_ids, self.pivots = ids, pivots
        self.vectors, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_group = np.argsort(group, kind="stable")  # ids ascend inside a group
        self.ids, self.first = ids[order][by_group], np.searchsorted(group[by_group], np.arange(len(self.vectors) + 1))
        near = nearest_pivots(self.vectors, pivots)
        place = np.argsort(near, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(near.ravel(), minlength=len(pivots)))[:-1]
        self.posted = np.split(place // near.shape[1], ends)
        self.places = np.split((place % near.shape[1]).astype(np.int32), ends)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> pa.RecordBatch:
        compare = min(len(self.vectors), max(RERANK_LEAST, int(share * len(self.vectors))))
        out = []
        for query_id, query, near in zip(query_ids, queries, nearest_pivots(queries, self.pivots)):
            closest = np.argpartition(self.footrule(near), compare - 1)[:compare]
            scores = self.vectors[closest] @ query
            out.append(self._best(query_id, closest, scores, k))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    def footrule(self, near: np.ndarray) -> np.ndarray:
        """Half the footrule distance of each vector's pivot order to the query's, less that of orders without a common pivot.

        A pivot that only one order holds counts as if it came right after the
        other's last. One at places a and b thus saves (size - a) + (size - b) - |a - b|,
        which is twice size - max(a, b).
        """
        distance = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(near):
            distance[self.posted[pivot]] += np.maximum(self.places[pivot], place) - len(near)
        return distance

    def _best(self, query_id: int, closest: np.ndarray, scores: np.ndarray, k: int) -> tuple:
        if len(scores) > k + 1:  # one more, since the query itself may be among them
            bound = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
            closest, scores = closest[scores >= bound], scores[scores >= bound]
        ids = [self.ids[self.first[c]:self.first[c + 1]][:k + 1] for c in closest]  # of equal vectors the smallest ids
        scores, ids = np.repeat(scores, [len(i) for i in ids]), np.concatenate(ids)
        scores, ids = scores[ids != query_id], ids[ids != query_id]
        top = np.lexsort((ids, -scores))[:k]
        return np.full(len(top), query_id), ids[top], scores[top]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the nearest pivots of each vector, nearest first, by angle."""
    closeness = vectors @ (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).T
    return np.argsort(-closeness, axis=1, kind="stable")[:, :NEAREST_PIVOTS]
