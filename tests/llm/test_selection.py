"""Resampling, URL filters and phrases against plain Python versions on small invented rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from petmart.llm import importance, phrases, urls

WORDS = "red green blue grey white black pink brown".split()


def some_words(seed: int, n: int, marks: str = "") -> str:
    rng = np.random.default_rng(seed)
    ends = [" ", *marks]
    return "".join(f"{WORDS[int(w)]}{ends[int(e)]} " for w, e in zip(rng.zipf(1.6, n) % len(WORDS), rng.integers(0, len(ends), n)))


def test_checksums_of_spans_equal_those_of_their_bytes():
    rng = np.random.default_rng(1)
    raw = rng.integers(0, 256, 20000, np.uint8)
    sizes = np.array([1, 2, 3, 63, 64, 65, 127, 128, 129, 1000, 4097, 9000])
    starts = rng.integers(0, len(raw) - sizes + 1)
    want = [zlib.crc32(raw[s:s + n].tobytes()) for s, n in zip(starts, sizes)]
    assert importance.crc32_of_spans(raw, starts, starts + sizes).tolist() == want


def plain_resample(texts, targets, percent, min_words, max_words, buckets):
    def features(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(own[i:i + n]) for n in range(1, max_words + 1) for i in range(len(own) - n + 1)]
        return len(own), [zlib.crc32(f.encode()) % buckets for f in runs]

    everything = Counter(b for _, t in texts for b in features(t)[1])
    target = Counter(b for t in targets for b in features(t)[1])
    s_all, t_all, rows = sum(everything.values()), sum(target.values()), []
    for i, text in texts:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + buckets) / ((everything[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= min_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def test_resampling_equals_a_plain_version(spark):
    texts = [(i, some_words(i, 5 + i % 40)) for i in range(150)] + [(200, None), (201, ""), (202, "é数字 A1-b2 " * 30), (203, "x" * 500 + " y" * 30)]
    texts += [(None, some_words(3, 40)), (7, texts[7][1])]
    target = ["grey white GREY", None, "white-white é数字", ""]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, rank int, Score string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for max_words in (1, 3):
        got = importance.resample(docs, wanted, percent=30, max_words=max_words, buckets=97).collect()
        want = plain_resample(texts, target, 30, 20, max_words, 97)
        assert Counter(map(tuple, got)) == Counter(want)
    assert importance.resample(docs.limit(0), wanted).count() == 0
    assert importance.resample(docs, wanted.limit(0)).count() == len(texts)


def test_longest_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    cases = {"http://a.example.net/en/1": "example.net/en/", "https://EXAMPLE.net/en/": "example.net/en/", "http://badexample.net/en/x": "net/",
             "http://x.net/?q=/en/": "net/", "http://x.net": None, "http://a.example.com/de/1#top": "example.com/de/", "http://example.com/en/de/": None,
             "http://b.org/fr/": "org/fr/", "http://b.org/FR/": None, "b.org/fr/": None, "": None, None: None,
             "ftp://b.org/fr/?x=http://x.net/": "org/fr/", "http://org/fr/" + "z" * 50000: "org/fr/", "http://net:80/": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] * 2, "page_id long, url string, verdict string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    for row in got:
        url = list(cases)[row.page_id]
        assert row.rule == cases[url]
        assert row.verdict == rules.get(row.rule, row.verdict) and row.verdict in ("allow", "block")
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        assert (row.host, row.path) == ((parts[1].lower(), parts[2]) if parts else ("", ""))
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_trees_find_held_out_urls(spark):
    # made-up addresses: the unwanted ones are long, with many digits and parameters
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1200):
        bad = i % 3 == 0
        path = "/".join(str(n) for n in rng.integers(10**5, 10**7, 4)) if bad else "/".join(rng.choice(WORDS, 2))
        query = "?" + "&".join(f"p{n}={rng.integers(0, 99)}" for n in range(rng.integers(2, 6))) if bad or i % 5 == 0 else ""
        rows.append((f"http://site{i % 40}.{'biz' if i % 7 else 'info'}/{path}{query}", bad, 1.0))
    table = spark.createDataFrame(rows, "url string, blocked boolean, Block_Score double")
    model = urls.fit_urls(spark.createDataFrame(rows[:800] + [(None, True, 0.0), ("http://x", None, 0.0)], table.schema))
    found = {r.url: r.block_score for r in urls.score_urls(table, model).collect()}
    right = sum((found[url] >= 0.5) == bad for url, bad, _ in rows[800:])
    assert right >= 0.97 * 400


def test_every_labelled_url_is_learnt_from(spark):
    # made-up addresses, more than a model once learnt from
    rows = spark.range(50000).select(F.format_string("http://a%d.x%d/", "id", F.col("id") % 3).alias("url"), F.lit(False).alias("blocked"))
    for_suffixes = rows.where(F.xxhash64(F.lit("half"), F.col("url")) % 2 == 0).count()
    assert urls.fit_urls(rows).suffixes.agg(F.sum("urls")).first()[0] == for_suffixes > 20000


def test_entropy_and_counts_of_a_url(spark):
    cases = ["http://a.b/c/d?x=1&y=22#z", "aaaa", "", "é数é数"]
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    for url, row in zip(cases, df.select(*[c.alias(n) for n, c in urls.lexical_features(df.url).items()]).collect()):
        kinds = Counter(c if c.isascii() else "é" for c in url)
        assert math.isclose(row.entropy, -sum(n / len(url) * math.log2(n / len(url)) for n in kinds.values()), abs_tol=1e-9)
        assert row.length == len(url) and row.digit_share * max(1, len(url)) == sum(c.isdigit() for c in url)
    assert [r.parameters for r in df.select(urls.lexical_features(df.url)["parameters"].alias("parameters")).collect()] == [2, 0, 0, 0]


def plain_phrases(rows, least, top, percent):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for n in range(1, 5):
                for i in range(len(own) - n + 1):
                    counts[lang or "und"][tuple(own[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in able.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= percent * able[q := p[i:i + n]]}
        found = []
        for p, a in able.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, words[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_version(spark, monkeypatch):
    rows = [(lang, some_words(i, 60, ".,\n\t")) for i, lang in enumerate(["en", "de", None, "und"] * 12)]
    rows += [("en", None), ("fr", ""), ("en", " \t\n..! "), ("de", "Über Éa\x0bÜber Éa. über Éa " * 9), ("en", "same words again " * 40), rows[0]]
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, n int").repartition(4)
    for least, top in ((5, 1000), (2, 7)):
        got = sorted(map(tuple, phrases.mine_phrases(docs, least, top).collect()))
        assert got == plain_phrases(rows, least, top, 80) and len(got) > 20
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)  # runs then share bits
    assert sorted(map(tuple, phrases.mine_phrases(docs, 5, 1000).collect())) == plain_phrases(rows, 5, 1000, 80)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 100)
    texts = [some_words(s, 200, ".") for s in range(3)] + [None, "one " * 300 + ". two"]
    batch = pa.RecordBatch.from_arrays([pa.array(["a", "b", "a", "a", "b"]), pa.array(texts)], names=["group", "text"])
    found = defaultdict(list)
    for group, numbers, words in phrases.word_runs([batch]):
        found[group].append(" ".join(words[n].decode() for n in numbers))
    assert len(found["a"]) > 5
    for group, rows in (("a", [texts[0], texts[2]]), ("b", [texts[1], texts[4]])):
        pieces = [[" ".join(p.split()) for p in " ".join(t).split(".") if p.strip()] for t in (found[group], rows)]
        assert pieces[0] == pieces[1]


def test_frequent_hashes_are_found_from_lists():
    random = np.random.default_rng(5)
    drawn = random.choice(random.integers(1, 1 << 63, 3000, np.uint64) & phrases.RUN_HASH, 12_000)  # each about four times
    blocks = [phrases.listed_runs(part, 5) for part in (drawn[:5000], drawn[5000:5001], drawn[5001:5001], drawn[5001:])]
    assert max(b.num_rows for b in blocks) <= phrases.RANGES
    lists = pa.Table.from_batches(blocks)
    found = [phrases.runs_of_range(lists.filter(pc.equal(lists["range"], r)), 5).tolist() for r in set(lists["range"].to_pylist())]
    assert sorted(sum(found, [])) == sorted(h for h, n in Counter(drawn.tolist()).items() if n >= 5)
