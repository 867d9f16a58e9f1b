"""Text operators against plain Python versions on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from petmart.llm import bpe, chat, chunk_dedup, packing, quality, simhash, toxicity

ALPHABET = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "naïve café … 数字 'tis don't I'LL  x1y22,33.\n\n\n ende   ", "a" * 300, "\\ <|im_end|> \\| \\\\",
             "word " * 3000]


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{ALPHABET[a]}{b}" for a, b in zip(rng.integers(0, len(ALPHABET), n), rng.integers(0, 50, n)))


def documents(spark, texts, extra=""):
    """Rows with an id, repeated text rows included; the extra columns' names clash with those of results."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra or 'other'} string")


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def plain_fingerprint(text: str) -> int:
    own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    base = words(1, 300)
    near = [" ".join(["new", *base.split()[i:]]) for i in range(1, 12)]
    texts = ODD_TEXTS + [base, base] + near + [words(s, 40) for s in range(2, 60)] + [None]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts, "fingerprint")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        new = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
        if new == root:
            break
        root = new
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == root
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_one_document_of_each_group_of_near_copies_stays_though_ids_repeat(spark):
    a, b, c, d = (words(s, 80) for s in range(70, 74))
    rows = [(1, a), (1, b), (1, c), (0, a), (None, a), (None, d), (None, d), (2, c), (2, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 0), (b, 1), (c, 1), (d, None)])


def test_tiles_link_what_all_pairs_link():
    rng = np.random.default_rng(3)
    centre = rng.integers(-(1 << 63), (1 << 63) - 1, 40)
    flips = [int(c) ^ (1 << int(b)) for c in centre for b in rng.integers(0, 63, 3)]
    a, b = np.unique(centre), np.setdiff1d(np.array(flips, np.int64), centre)
    found = simhash.link_tiles(a, b, 3, same=False)
    linked = {int(x) for pair in found for x in pair}
    want = {int(v) for x in a for y in b if (int(x) ^ int(y)).bit_count() <= 3 or ((int(x) ^ int(y)) % (1 << 64)).bit_count() <= 3 for v in (x, y)}
    assert linked == want and len(found) < len(a) + len(b)


def test_tiles_of_many_parts_link_what_all_pairs_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 5)
    rng = np.random.default_rng(5)
    prints = [0x0F0F]  # a long chain of near values, and others of the same bit counts
    for _ in range(150):
        prints.append(prints[-1] ^ (1 << int(rng.integers(0, 12))) ^ (1 << int(rng.integers(0, 62))))
    prints = sorted(set(prints))
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3).collect()

    def groups(links):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups([(r.a, r.b) for r in found]) == groups([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])


def test_quality_counts_and_verdicts(spark):
    good = ".\n".join(words(s, 12) for s in range(5)) + "."
    texts = ODD_TEXTS + [good, good + "\nHome | About | Contact | Help.", "a | b | c | d | e | f.\n" * 3 + "x y z.", good.replace(" ", "## ")]
    rows = {r.doc_id: r for r in quality.clean_documents(documents(spark, texts, "kept")).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(own[j:j + 5]) for j in range(len(own) - 4))
        repeated = {j + k for j in range(len(own) - 4) if runs[tuple(own[j:j + 5])] > 1 for k in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    n = len(ODD_TEXTS)
    assert [rows[i].kept for i in range(n, n + 4)] == [True, True, False, False]
    assert rows[n + 1].clean_text == good
    assert not any(rows[i].kept for i in range(3))


def test_byte_pairs_equal_tiktoken_and_decode(spark, tokenizer_dir):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encoder = bpe.encoder(bpe.read_ranks(path))
    ranks = {token: i for i, token in encoder.tokens.items()}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(0)
    noise = ["".join(map(chr, rng.choice([97, 98, 116, 104, 101, 110, 105, 233, 0x4E00, 0x1F600], 200))) for _ in range(40)]
    texts = ODD_TEXTS + noise
    encoded = bpe.encode_texts(documents(spark, texts, "token_ids"), path)
    for row in encoded.collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
    for row in bpe.decode_ids(encoded, path).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_packed_pieces_give_back_every_token(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    texts = ODD_TEXTS + [words(s, 50) for s in range(30)] + [f"one{s}two {s.upper()} {s}" for s in special]
    pieces = packing.pack_documents(documents(spark, texts, "length").repartition(5), path, end_id=2, length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist(), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [t for _, ids, _ in sorted(by_doc[i]) for t in ids] == own
        assert {n for *_, n in by_doc[i]} == {len(own)}
    for sequence, parts in by_sequence.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or sequence == max(by_sequence)
    assert packing.pack_documents(documents(spark, []), path, end_id=2).count() == 0


def test_repeated_passages_stay_in_one_document(spark):
    passage = words(100, 60)
    texts = [f"{words(1, 40)} {passage}\n{words(2, 30)}", f"{words(3, 55)}\n{passage} {words(4, 10)}", words(5, 80), None, "",
             f"short {words(6, 8)}", f"other {words(6, 8)}"]
    rows = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(documents(spark, texts, "removed_words")).collect()}
    assert [i for i in rows if rows[i].removed_words] == [1]
    assert 40 <= rows[1].removed_words <= 60 and passage not in rows[1].text
    assert rows[1].text.startswith(words(3, 55)) and rows[1].text.endswith(words(4, 10))
    assert all(rows[i].text == texts[i] for i in rows if i != 1)
    odd = documents(spark, texts, "_key").withColumnRenamed("doc_id", "id").selectExpr("*", "1 as Removed_Words")
    again = {r.id: r for r in chunk_dedup.drop_repeated_passages(odd, id_col="id").collect()}
    assert {i: (r.text, r["_key"], r["removed_words"]) for i, r in again.items()} == {i: (r.text, "x", r["removed_words"]) for i, r in rows.items()}


def test_chunks_cover_the_text_and_survive_insertions():
    text = words(7, 500).encode()
    chunks = chunk_dedup.Chunks(text, 25)
    assert chunks.bounds[0] == 0 and chunks.bounds[-1] == len(text) and chunks.words.sum() == 500
    assert all(chunks.words[i:j].sum() >= 25 > chunks.words[i:j - 1].sum() for i, j in zip(chunks.first, chunks.end))
    moved = chunk_dedup.Chunks(b"something  new\n" + text, 25).digests
    assert len(set(chunks.digests) - set(moved)) <= 2


def runs(text: str, size: int) -> list[tuple[str, ...]]:
    own = text.split()
    return [tuple(own[i:i + size]) for i in range(len(own) - size + 1)]


def test_only_words_of_runs_that_another_document_holds_are_removed(spark):
    # each text takes a passage of 20 to 90 words from each of four sources; no word comes twice in a text
    rng, texts = np.random.default_rng(11), []
    for doc in range(60):
        own = []
        for source in rng.permutation(4):
            first = rng.integers(0, 210)
            own += [f"own{doc}x{len(own) + i}" for i in range(15)]
            own += [f"{ALPHABET[i % 18]}{source}x{i}" for i in range(first, first + rng.integers(20, 90))]
        texts.append(" ".join(own))
    left = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    holders = defaultdict(set)
    for doc, text in enumerate(texts):
        for run in runs(text, 25):
            holders[run].add(doc)
    for doc, text in enumerate(texts):
        own, shared = text.split(), set()
        for i, run in enumerate(runs(text, 25)):
            if min(holders[run]) < doc:
                shared.update(range(i, i + 25))
        kept = [own.index(word) for word in left[doc].text.split()]
        assert len(own) - len(kept) == left[doc].removed_words
        assert len(set(range(len(own))) - set(kept) - shared) == 0
    # every repeated chunk stays whole in the first document that holds it
    stays, first_holder = [set(chunk_dedup.Chunks(t.encode(), 25).digests.tolist()) for t in texts], {}
    for doc, digests in enumerate(stays):
        for digest in digests:
            first_holder.setdefault(digest, doc)
    for doc in range(len(texts)):
        later = set().union(*stays[doc + 1:])
        whole = " ".join(left[doc].text.split())
        chunks = chunk_dedup.Chunks(texts[doc].encode(), 25)
        for digest, i, j in zip(chunks.digests.tolist(), chunks.first, chunks.end):
            if first_holder[digest] == doc and digest in later:
                assert texts[doc][chunks.bounds[i]:chunks.bounds[j]].strip() in whole
    assert sum(r.removed_words for r in left.values()) > 3000


def test_toxicity_finds_held_out_texts(spark):
    # made-up insults stand for the real ones
    texts = [words(s, 60) + (" you grobnik zlorp" if s % 4 == 0 else "") for s in range(200)]
    docs = documents(spark, texts + [None, ""], "score")
    labels = spark.createDataFrame([(s, int(s % 4 == 0)) for s in range(120)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.withColumnRenamed("score", "Score"), labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(rows[s].predicted == (s % 4 == 0) for s in range(120, 200))
    assert rows[200].score == rows[201].score < 0.7
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).where("predicted = 1").count() == 0


def test_conversations_read_back_as_they_were(spark):
    # made-up turns, some with control strings
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "assistant", "a\\b <|im_turn|>"),
             (1, 3, "assistant", None), (1, 4, "assistant", "é"), (2, None, None, "x"), (None, 0, "user", "no id"), (3, 0, "sys tem\n", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df)
    rows = {r.conv_id: r for r in out.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (1, 2, None, 3):
        assert [tuple(t) for t in rows[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert rows[1].learned == "a\\b <|im_turn|>é" and rows[2].learned == ""
    assert rows[1].formatted.count("<|im_start|>") == 2
    assert hashlib.sha256(rows[3].formatted.encode()).digest() and out.where("false").count() == 0


def test_marks_and_wide_characters_keep_their_place_under_the_loss_mask(spark):
    # made-up turns that begin with a byte order mark or hold characters beyond 16 bits
    texts = ["\ufeffmark", "\U0001f600 a\\", "", "\ufeff", "é<|"]
    df = spark.createDataFrame([(1, i, "assistant" if i % 2 == 0 or i == 3 else "user", t) for i, t in enumerate(texts)],
                               "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df).withColumn("learned", chat.read_learned(F.col("formatted"), F.col("loss_spans"))).first()
    assert out.learned == "\ufeffmark" + "" + "\ufeff" + "é<|"
    assert [out.formatted[s.start:s.start + s.length] for s in out.loss_spans] == ["\ufeffmark", "", "\ufeff", "é<\\|"]


def test_time_grows_with_the_turns_of_a_conversation_and_not_with_their_square(spark):
    turns = spark.range(32_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat(string(id), 20) text")
    start = time.time()
    out = chat.format_conversations(turns)
    row = out.select(F.size(chat.read_turns(F.col("formatted"))).alias("n"),
                     F.sha2(chat.read_learned(F.col("formatted"), F.col("loss_spans")), 256).alias("learned")).first()
    assert time.time() - start < 30  # minutes if every turn copied what came before it
    assert (row.n, row.learned) == (32_000, hashlib.sha256("".join(str(i) * 20 for i in range(1, 32_000, 2)).encode()).hexdigest())
