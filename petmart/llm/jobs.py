"""Entry points over whole tables: each takes a session and the folder of input tables.

Texts, vectors and archives are large, so these jobs return sizes and digests
that a later run or another implementation can be checked against. The
operators beside this module return the texts, ids and spans themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm import (
    ann,
    bpe,
    chat,
    chunk_dedup,
    importance,
    packing,
    phrases,
    quality,
    simhash,
    templates,
    toxicity,
    urls,
    warc,
)
from petmart.sinks.tables import work_dir
from petmart.sources.tables import read_table

DOCUMENT_END = 2
# hosts and starts of paths; the longest that fits a page decides
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector of ``embeddings``."""
    vectors = read_table(spark, base_dir, "embeddings")
    return ann.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive ``pages`` as WARC files and list the records as read back from them."""
    archives = f"{work_dir(spark)}/petmart/llm/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, base_dir, "pages"), archives)
    records = warc.record_summaries(warc.read_archives(spark, archives, keep_data=False))
    return records.select(warc.record_key(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", warc.record_key(F.col("refers_to")).alias("refers_to"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line and document verdicts for every text of ``documents``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return quality.clean_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "base_failed", "kept", "lost_words")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted text and its loss mask give back."""
    formatted = chat.format_conversations(turns)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                             chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(said, "")).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), _sha256(F.col("learned")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def byte_pair_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text of ``documents`` with byte-level BPE and decode the ids again."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = (bpe.encode_texts(docs, ranks).withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
                                                          "ids_sha256": _sha256(F.col("token_ids"))}).drop("text"))
    return bpe.decode_ids(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", _sha256(F.col("decoded")).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring a classifier; about every third is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model from the labels that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores for every text of ``documents``, learned from the labels that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_on_labels(spark, base_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into sequences of 4096 tokens and digest each piece."""
    docs = read_table(spark, base_dir, "documents")
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir), DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The texts of ``documents`` without passages that an earlier document holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return chunk_dedup.drop_repeated_passages(docs)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return templates.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every text of ``documents``."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of ``documents``, those whose words are most like the texts of ``benchmark`` first."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, read_table(spark, base_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each of ``pages`` by its URL alone."""
    return urls.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return phrases.mine_phrases(read_table(spark, base_dir, "documents"))
