"""Concatenate-and-cut packing of tokenised documents into fixed-length sequences.

All documents form one long stream of tokens that is cut every ``length``
tokens, so only the last sequence needs padding. No task sees the whole stream:
the first pass tokenises and notes, for each document, how many tokens its own
task wrote before it; sums over the tasks' totals turn that into a place in the
stream; the second pass cuts each document where a sequence ends. A document
that crosses such a border has a piece in each sequence it touches.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.llm.tasks import Known, add_columns, stored

WORDS_KEPT = 1 << 18
RUNS_KEPT = 1 << 19
# between a Latin letter and an ASCII mark or digit, but not at an apostrophe, which may start a contraction
RUN_BORDER = re.compile(r"(?<=[a-zà-öø-ÿ])(?=[!-&(-@\[-`{-~])|(?<=[!-&(-@\[-`{-~])(?=[a-zà-öø-ÿ])")


@lru_cache(1)
def word_tokenizer(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to token ids (little-endian unsigned 32-bit), without special tokens.

    The strings of special tokens are ordinary text, so no document can end a sequence or begin one.

    For tokenizers that lower the case, drop white space, and split letters from
    marks: each distinct run is encoded once. Others are refused. Tasks of one
    Python worker share the tokenizer and the words it knows.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # as ordinary text
    model = tokenizer.model

    def encode_run(run: str) -> bytes:
        if run.isascii() and run.isalpha():  # nothing to normalise or split
            ids = [token.id for token in model.tokenize(run)]
        else:
            ids = tokenizer.encode(run, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        return runs[text] if text.isalpha() else b"".join([runs[run] for run in RUN_BORDER.split(text)])

    runs, words = Known(encode_run, RUNS_KEPT), Known(encode_word, WORDS_KEPT)

    def encode(text: bytes) -> bytes:
        return b"".join(map(words.__getitem__, text.lower().split()))

    probe = "Ab, (cd)\te-f; x9.\n"
    if encode(probe.encode()) != np.array(tokenizer.encode(probe, add_special_tokens=False).ids, "<u4").tobytes():
        raise ValueError("the tokenizer does not encode words independently of their case and neighbours")
    return encode


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut the stream of all documents into sequences; one row per piece.

    Columns: ``id_col``; ``start``, the document's tokens before the piece;
    ``length``; ``token_ids`` (little-endian unsigned 32-bit); ``doc_tokens``,
    with the end token; ``sequence_id``; ``offset`` in the sequence. Every row of
    ``docs`` is packed, repeated rows and NULL ids included; an empty or NULL
    text is its end token alone. Without rows there are no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encode, task, before = word_tokenizer(vocabulary.value), TaskContext.get().partitionId(), 0

        def tokens(text: bytes) -> tuple:
            nonlocal before
            ids = encode(text) + end
            first, before = before, before + len(ids) // 4
            return task, first, len(ids) // 4, ids

        return tokens

    written = stored(add_columns(docs.withColumn("_id", F.col(id_col)), text_col, start,
                                 "task int, before long, doc_tokens long, ids binary", keep=["_id"]), "tokens")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = written.groupBy("task").agg(F.sum("doc_tokens").alias("total"))  # one row per task
    places = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("task_start"))
    return _cut(written.join(F.broadcast(places), "task").withColumn("at", F.col("task_start") + F.col("before")), length
                ).withColumnRenamed("_id", id_col)


def _cut(placed: DataFrame, length: int) -> DataFrame:
    at, total = F.col("at"), F.col("doc_tokens")
    sequences = F.sequence(F.floor(at / length), F.floor((at + total - 1) / length))

    def piece(sequence):
        start = F.greatest(sequence * length - at, F.lit(0))
        size = F.least((sequence + 1) * length - at, total) - start
        return F.struct(start.alias("start"), size.alias("length"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("token_ids"),
                        sequence.alias("sequence_id"), (at + start - sequence * length).alias("offset"))

    pieces = placed.select("_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
    return pieces.select("_id", "piece.start", "piece.length", "piece.token_ids", "doc_tokens", "piece.sequence_id",
                         "piece.offset")
