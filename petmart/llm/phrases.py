"""Finds phrases whose words occur together more often than apart.

Every word starts one window of up to ``MAX_WORDS`` words, padded where its piece
of text ends. Only these longest windows are counted. A shorter phrase occurs
exactly where a window begins with it, so Spark's ROLLUP over the window's
columns gives the counts of all shorter phrases and words too. Windows of a
single word have nothing to roll up and are added to the counts of words.

Most windows occur once, and would make the largest shuffle. A phrase can't be
more frequent than any shorter run of words in it, so single words and then runs
of two and three are counted first, by hash, and windows end before a run that is
too rare. Rare words are only added up, for the size of their group.
A table of bits, whose size is fixed, tells the frequent runs; where two share a
bit a window may be longer than needed, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petmart.llm.tasks import stored, text_bytes

MAX_WORDS = 4
WORDS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
FILTER_WORDS = 3
FILTER_BITS = 1 << 26
# The part of a run's hash that is counted: its upper bits tell the range in which it is, and only the lower ones are listed there.
RANGES, LISTED_BITS = 1024, 31
RUN_HASH = np.uint64((RANGES << LISTED_BITS) - 1)
SLICE_BYTES = 4 << 20  # of text worked on at once
BREAK = b"."
# pieces end at .,;:!? and at line breaks; A-Z are lower-cased
PIECES = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\v\f\r" else b for b in range(256))


class Numbers(dict):
    """Numbers words from 1 as they come; 0 stands for the end of a piece."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def word_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """(group, numbers, words) for blocks of text of one group; ``words[number]`` is a word, and 0 ends a piece."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            if text:
                waiting.setdefault(group, []).append(text.translate(PIECES))
                size += len(text)
            if size >= SLICE_BYTES:
                yield from _numbered(waiting)
                waiting, size = {}, 0
    yield from _numbered(waiting)


def _numbered(waiting: dict[str, list[bytes]]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    for group, texts in waiting.items():
        joined, at = BREAK.join(texts), 0
        while at < len(joined):
            end = joined.find(BREAK, at + SLICE_BYTES)  # a very long text is cut between pieces
            end = len(joined) if end < 0 else end + 1
            numbers = Numbers()
            words = joined[at:end].replace(BREAK, b" . ").split()
            found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            yield group, np.append(found, [0] * MAX_WORDS), list(numbers)
            at = end


def run_hashes(group: str, found: np.ndarray, words: list[bytes], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, 0 where it would go over the end of a piece."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(found) - size + 1
    whole, mixed = np.ones(n, bool), np.full(n, xxhash.xxh3_64_intdigest(group.encode(), size), np.uint64)
    for next_ in (found[k:k + n] for k in range(size)):
        whole &= next_ > 0
        mixed = (mixed ^ own[next_]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.where(whole, mixed | np.uint64(1), np.uint64(0))


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in ``table``; 0 has none."""
    bit = (hashes >> np.uint64(1)) & np.uint64(8 * len(table) - 1)
    return (hashes > 0) & (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def listed_runs(hashes: np.ndarray, least: int) -> pa.RecordBatch:
    """A row for each range of hashes, with the different ones in it and how often each occurs, at most ``least`` times.

    Lists take less than half the shuffle that a row for each hash would.
    """
    runs, n = np.unique(hashes.view(np.int64), return_counts=True)
    ranges, first = np.unique(runs >> LISTED_BITS, return_index=True)
    edges = pa.array(np.append(first, len(runs)), pa.int32())
    lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (runs & ((1 << LISTED_BITS) - 1), np.minimum(n, least))]
    return pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *lists], names=["range", "runs", "n"])


def runs_of_range(lists: pa.Table, least: int) -> np.ndarray:
    """The hashes of one range that occur ``least`` times in all of its lists together."""
    listed, n = (np.concatenate([c.flatten().to_numpy() for c in lists[name].chunks]).astype(np.int64) for name in ("runs", "n"))
    both = np.sort(listed << 32 | n)
    runs = both >> 32
    first = np.flatnonzero(np.diff(runs, prepend=-1))
    often = np.add.reduceat(both & 0xFFFFFFFF, first) >= least
    return runs[first][often] | lists["range"][0].as_py() << LISTED_BITS


def frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits with a bit for each run of up to ``FILTER_WORDS`` words that occurs ``least`` times."""
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for size in range(1, FILTER_WORDS + 1):
        table |= _frequent(texts, least, size, table)
    return table


def _frequent(texts: DataFrame, least: int, size: int, shorter: np.ndarray) -> np.ndarray:
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, found, words in word_runs(batches):
            hashes = run_hashes(group, found, words, size)
            if size > 1:  # both runs that are one word shorter must be frequent
                inner = marked(known.value, run_hashes(group, found, words, size - 1))
                hashes = hashes[inner[:-1] & inner[1:]]
            yield listed_runs(hashes[hashes > 0] & RUN_HASH, least)

    def add_up(lists: pa.Table) -> pa.Table:
        return pa.table({"run": runs_of_range(lists, least)})

    bit = F.shiftrightunsigned("run", 1).bitwiseAND(FILTER_BITS - 1)
    often = texts.mapInArrow(run, "range int, runs array<int>, n array<int>").groupBy("range").applyInArrow(add_up, "run long")
    numbers = (often.select(F.shiftright(bit, 6).alias("at"), bit.alias("bit"))
               .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[numbers["at"].to_numpy()] = numbers["bits"].to_numpy()
    return table.view(np.uint8)


def windows(table: np.ndarray, group: str, found: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each different window as a row of word numbers, 0 where it is padded, and how often it occurs.

    All windows that begin with a rare word are one row without words.
    """
    frequent = {size: marked(table, run_hashes(group, found, words, size)) for size in range(1, FILTER_WORDS + 1)}
    size = len(found) - MAX_WORDS
    open_ = frequent[1][:size]
    columns = [np.where(open_, found[:size], 0)]
    for lead in range(1, MAX_WORDS):
        longest = min(lead + 1, FILTER_WORDS)  # of the runs that end with this word
        open_ = open_ & frequent[longest][lead + 1 - longest:][:size]
        columns.append(np.where(open_, found[lead:lead + size], 0))
    rows = np.stack(columns)[:, found[:size] > 0]
    key = rows[0]
    for column in rows[1:]:  # windows so far, numbered without gaps, so that the next word fits in
        key = np.unique(key * len(words) + column, return_inverse=True)[1]
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return rows[:, at], n


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """(group, size, phrase, n) of every phrase of up to ``MAX_WORDS`` words that occurs ``least`` times.

    ``texts`` has a group and a text. The row of size 0 has the number of words of the group.
    """
    table = texts.sparkSession.sparkContext.broadcast(frequent_runs(texts, least))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, found, words in word_runs(batches):
            rows, n = windows(table.value, group, found, words)
            known = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(group, len(n)), *(known.take(pa.array(c)) for c in rows), pa.array(n, pa.int64())],
                                             names=["group", *WORDS, "n"])

    counted = stored(texts.mapInArrow(run, f"group string, {', '.join(f'{w} string' for w in WORDS)}, n long"), "windows")
    alone = F.col(WORDS[1]) == ""
    summed = counted.where(~alone).rollup("group", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("id"))
    # the grouping id has a bit for each column that was summed over, the last column lowest
    sized = summed.withColumn("size", MAX_WORDS - F.bit_count("id")).where("size >= 1")
    last_word = F.coalesce(*[F.col(w) for w in reversed(WORDS)])
    begun = sized.where((last_word != "") & ((F.col("size") == 1) | (F.col("n") >= least))).select(
        "group", "size", F.concat_ws(" ", *WORDS).alias("phrase"), "n")
    # a word before the end of its window begins no phrase, so it needs no shorter prefixes
    single = counted.where(alone & (F.col(WORDS[0]) != "")).select("group", F.lit(1).alias("size"), F.col(WORDS[0]).alias("phrase"), "n")
    found = begun.unionByName(single).groupBy("group", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    totals = counted.groupBy("group").agg(F.sum("n").alias("n"))
    return found.unionByName(totals.select("group", F.lit(0).alias("size"), F.lit("").alias("phrase"), "n"))


def _words(phrase: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def _parts(longest: DataFrame) -> DataFrame:
    """A row for each way to cut a phrase in two: ``k`` words before the cut, and a row for either side."""
    cuts = longest.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    sides = F.array(_words(F.col("phrase"), 1, F.col("k")), _words(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")))
    return cuts.select("group", "phrase", "a", "k", F.posexplode(sides).alias("side", "part"))


def _contained(longest: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, how often the most frequent of these occurs."""
    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    longer = longest.where("size > 2").withColumn("own", F.explode(sizes))
    firsts = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("own") + 1)))
    inner = firsts.select("group", _words(F.col("phrase"), F.col("first"), F.col("own")).alias("phrase"), "a")
    return inner.groupBy("group", "phrase").agg(F.max("a").alias("longer"))


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, contained_percent: int = 80, group_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to ``MAX_WORDS`` words for each ``group_col`` whose parts most often occur together.

    A phrase occurs ``least`` times or more. It scores 2,000,000 times its
    occurrences ``a`` over those of its two parts, ``l`` and ``r``, cut where that
    is lowest. A phrase that ``contained_percent`` of the time stands in one longer
    phrase is left out. Columns: ``group_col``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the group), ``score``.

    A NULL group is ``und``. NULL and empty texts have no words. Repeated rows count
    each time. Equal scores are ranked by ``a``, then by the bytes of the phrase.
    Without documents there are no phrases.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"))
    counts = stored(count_phrases(texts, least), "phrases")
    known = counts.where("size > 0").select("group", F.col("phrase").alias("part"), F.col("n").alias("found"))
    longest = counts.where("size > 1").withColumnRenamed("n", "a")
    sides = _parts(longest).join(known, ["group", "part"]).groupBy("group", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("found"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("found"))).alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    weakest = sides.groupBy("group", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    own = weakest.join(_contained(longest), ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * contained_percent))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("group", "n")
    return best.join(totals, "group").select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                             "cut.l", "cut.r", "n", "cut.score")
