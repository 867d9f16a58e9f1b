"""Every stage of the corpus pipeline on small invented documents, and the whole run."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string"
VOCABULARY = [f"{a}{b}" for a in "ka lo mi nu pe ra so ti vu ze".split() for b in "ba de fi go hu ja ke li mo nu".split()]


def prose(seed: int, lines: int = 8) -> str:
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(VOCABULARY, 12)).capitalize() + "." for _ in range(lines))


def documents(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in texts.items()], SCHEMA)


def texts(df) -> dict[int, str]:
    assert "_key" in df.columns
    return {r.doc_id: r.text for r in df.collect()}


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """Tables in which every fourth document holds made-up insults."""
    path = tempfile.mkdtemp(prefix="corpus-")
    docs = {i: prose(i) + (" You grobnik zlorp." if i % 4 == 0 else "") for i in range(160)}
    docs |= {200: docs[1], 201: docs[2].replace("Ka", "ka"), 202: None, 203: "short"}
    documents(spark, docs).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(texts(corpus_pipeline.drop_toxic(spark, docs, folder))) == {i for i in range(160) if i % 4} | {200, 201, 202, 203}


def test_bad_lines_and_bad_documents_go(spark):
    docs = documents(spark, {1: prose(1), 2: prose(2) + "\nHome | About | Contact | Help", 3: "Home | About | Contact\n" * 9, 4: None})
    assert texts(corpus_pipeline.keep_good_lines(spark, docs, "")) == {1: prose(1), 2: prose(2)}


def test_one_of_near_copies_stays(spark):
    docs = documents(spark, {5: prose(1, 40), 3: prose(1, 40) + " End.", 4: prose(2), 6: prose(2)})
    assert texts(corpus_pipeline.keep_one_of_near_copies(spark, docs, "")) == {3: prose(1, 40) + " End.", 4: prose(2)}


def test_repeated_passages_go(spark):
    docs = documents(spark, {1: prose(1), 2: f"{prose(2)}\n{prose(1)}\n{prose(3)}"})
    left = texts(corpus_pipeline.drop_repeated_passages(spark, docs, ""))
    assert left[1] == prose(1) and left[2].startswith(prose(2)) and left[2].endswith(prose(3)) and len(left[2]) < 1.3 * len(prose(2) + prose(3))


def test_the_whole_run_packs_what_every_stage_keeps(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {i for i in range(160) if i % 4}
    by_doc = {p.doc_id: 0 for p in pieces}
    for p in pieces:
        by_doc[p.doc_id] += p.length
    assert all(by_doc[p.doc_id] == p.doc_tokens for p in pieces)
