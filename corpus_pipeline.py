"""From a table of documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables. All but the last return documents again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm import chunk_dedup, jobs, packing, quality, simhash, toxicity
from petmart.llm.tasks import stored, unused_name
from petmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = toxicity.score_toxicity(docs, jobs.fit_on_labels(spark, base_dir, docs))
    return scored.where("predicted = 0").select(*docs.columns)


def keep_good_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    cleaned = quality.clean_documents(docs).where("kept").withColumn("text", F.col("clean_text"))
    return _with_length(cleaned, docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Documents without an id rank last in their group. Different rows with one id
    are told apart, and ranked, by a hash of the row.
    """
    rank = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(*docs.columns).alias("row"))
    key = unused_name(docs, "_key")
    keyed = docs.withColumn(key, rank)
    groups = simhash.near_duplicates(keyed, id_col=key, shingle_words=3, max_bits=3)
    firsts = groups.where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return _with_length(chunk_dedup.drop_repeated_passages(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of fixed length, as one row per piece of a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, jobs.DOCUMENT_END)


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
