"""SimHash fingerprints and exact near-duplicate groups by tiled bit comparison.

Fingerprints within a few bits of each other are found without an index that
could miss some. Each fingerprint belongs to the tile of the bit counts of its
four quarters. Two fingerprints differ in at least as many bits as their counts
do, so tile pairs whose counts differ by more than the radius are skipped; the
rest are compared with exclusive-or and bit counts on whole arrays. A tile pair
reports a spanning forest of what it links, never all pairs, so a large group
of near copies stays as small as the number of its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.llm.tasks import add_columns, stored
from petmart.operators.components import connected_components

SEED = 42
QUARTERS = 4
TILE_ROWS = 4096
BLOCK_PAIRS = 1 << 20
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of word shingles, as a signed number; 0 for a text without words.

    A-Z become lower case, words end at ASCII white space, repeated shingles
    count each time, and a bit is set if over half the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for first in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - first)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for _, s in zip(range(n), shingles)), "<u8", n)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64).sum(0, np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long), ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and ``component_id`` is the smallest id reachable over links. Empty
    and NULL texts have fingerprint 0, linked like any other. A repeated row
    gets a row each; a NULL id never becomes a ``component_id`` unless its whole
    component has none.
    """
    prints = stored(add_columns(docs, text_col, lambda: lambda text: (fingerprint(text, shingle_words),),
                                "fingerprint long", keep=[id_col]), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_pairs(firsts.select("fingerprint"), max_bits), "a", "b")
    members = (firsts.join(roots, firsts.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(members.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(id_col, "fingerprint", "component_id"))


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits, directly or over others."""
    tiles = stored(_tiles(prints), "tiles")
    # a tile number is four bit counts of 0 to 16, so there are never more than 17^4 of them
    sizes = F.broadcast(tiles.groupBy(F.col("tile").alias("near_tile")).agg(F.count("*").alias("shares")))
    steps = F.array(*[F.lit(s) for s in _steps(max_bits)])
    # a tile of many parts meets its neighbours in as many shares, each with all of its parts and some of theirs
    left = (tiles.select("tile", F.col("part").alias("part_a"), F.col("prints").alias("prints_a"), F.explode(steps).alias("step"))
            .withColumn("near_tile", F.col("tile") + F.col("step")).join(sizes, "near_tile")
            .withColumn("share", F.pmod(F.xxhash64("tile", "part_a"), "shares")))
    right = (tiles.select(F.col("tile").alias("near_tile"), "part", "prints").join(sizes, "near_tile")
             .select("near_tile", "part", "prints", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")))
    pairs = (left.join(right, ["near_tile", "share"])
             .where((F.col("step") != 0) | (F.col("part_a") <= F.col("part")))
             .select("prints_a", "prints", ((F.col("step") == 0) & (F.col("part_a") == F.col("part"))).alias("same")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, same in zip(_lists(batch.column(0)), _lists(batch.column(1)), batch.column(2).to_pylist()):
                found = link_tiles(a, b, max_bits, same)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def _tiles(prints: DataFrame) -> DataFrame:
    """Arrays of distinct fingerprints by tile; large tiles are split into parts of about TILE_ROWS."""
    numbered = prints.select("fingerprint", _tile(F.col("fingerprint")).alias("tile"))
    parts = numbered.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return (numbered.join(F.broadcast(parts), "tile")  # at most 17^4 rows
            .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
            .agg(F.collect_list("fingerprint").alias("prints")))


def _tile(value: Column) -> Column:
    counts = [F.bit_count(F.shiftrightunsigned(value, 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    tile = F.lit(0)
    for count in counts:
        tile = tile * F.lit(32) + count  # counts and their differences stay below 32, so sums never collide
    return tile


def _steps(max_bits: int) -> list[int]:
    """Differences of tile numbers whose counts differ by at most ``max_bits`` in all; one of each +/- pair."""
    near = range(-max_bits, max_bits + 1)
    steps = [s for s in product(near, repeat=QUARTERS) if sum(map(abs, s)) <= max_bits and s >= (0,) * QUARTERS]
    return [sum(x * 32 ** (QUARTERS - 1 - i) for i, x in enumerate(s)) for s in steps]


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[i:j] for i, j in zip(ends, ends[1:]))


def link_tiles(a: np.ndarray, b: np.ndarray, max_bits: int, same: bool) -> np.ndarray:
    """Pairs (n, 2) that connect what exclusive-or and bit counts find near between two tiles."""
    nodes, found = np.concatenate([a, b]), []
    rows = max(1, BLOCK_PAIRS // max(1, len(b)))
    for first in range(0, len(a), rows):
        apart = a[first:first + rows, None] ^ b[None, :]
        near = np.bitwise_count(apart.view(np.uint64)) <= max_bits  # of a signed number only its size would count
        left, right = np.nonzero(near)
        left = left + first
        if same:
            left, right = left[left < right], right[left < right]
        if len(left):
            found.append(spanning_links(left, right + len(a), len(nodes)))
    if not found:
        return np.empty((0, 2), np.int64)
    return nodes[spanning_links(*np.concatenate(found).T, len(nodes))]


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """At most one link per node, (node, smallest node it reaches), that connects what the given links do."""
    label = np.arange(size)
    while (label[left] != label[right]).any():
        low = np.minimum(label[left], label[right])
        for end in (left, right):
            np.minimum.at(label, label[end], low)
            np.minimum.at(label, end, low)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(size))
    return np.stack([moved, label[moved]], axis=1)
