"""Connected components of a large graph by alternating star contraction.

Every round first links each node's larger neighbours to the smallest node near
it, then does the same with its smaller neighbours. The number of rounds grows
with the logarithm of the number of nodes, not with the length of a chain, and
no node's neighbours are ever gathered in one place: minima combine before the
shuffle, and the joins carry one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.sinks.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a smaller node in its component.

    ``root`` is the component's smallest node. Roots themselves, and nodes
    without links, have no row. Links may repeat, run in either direction or
    join a node to itself; links with a NULL end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(left, right), F.least(left, right)
    stars = (links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .select(high.alias("node"), low.alias("root")).where("node > root").distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        stars = _link_smaller(_link_larger(stars)).distinct().checkpoint()


def _link_larger(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
    return both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _link_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root")))
