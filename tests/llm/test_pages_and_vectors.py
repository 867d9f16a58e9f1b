"""Archives, page templates and the vector index on small invented rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest

from petmart.llm import ann, templates, warc
from petmart.sinks.tables import work_dir


def test_archives_give_back_every_payload(spark):
    long = "ä\r\n\r\nWARC/1.1\r\n" * 900
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (5, "u", None),
            (None, "http://a/x y", "é" * 700), (7, "http://a/7", "\n" * 5000), (2, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = f"{work_dir(spark)}/archive-test"
    warc.write_archives(pages, path, segment_bytes=1000)
    chunks = warc.read_archives(spark, path, chunk_bytes=300)
    payloads = {}
    for r in sorted(chunks.where("record_type = 'response'").collect(), key=lambda r: r.chunk_no):
        assert len(r.chunk) <= 300
        payloads.setdefault(r.record_id, {})[r.chunk_no] = bytes(r.chunk)
    stored = sorted(b"".join(c for _, c in sorted(p.items())) for p in payloads.values())
    assert stored == sorted((t or "").encode() for t in [long, "short", "short", None, "é" * 700, "\n" * 5000])
    got = sorted((warc_key(r.record_id), r.record_type, warc_key(r.refers_to), r.payload_bytes, r.payload_digest)
                 for r in warc.record_summaries(chunks).collect())
    want = sorted(("" if k is None else str(k), "revisit" if k == 1 else "response", "2" if k == 1 else "",
                   len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest()) for k, _, t in rows)
    assert got == want


def warc_key(record_id: str | None) -> str:
    return record_id.split(":")[2] if record_id else ""


PAGE = """<html><head><title>T</title><script>x = "<p>no</p>"</script></head><body><div class="menu-top"><a href=/>Home</a></div>
<div id="links"><a href=/1>one link</a> <a href=/2>another</a></div>{body}<footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_the_template_out(spark):
    articles = [f"<article><header><h1>Title {i} &amp; more</h1></header><p>First  <b>bold</b>\n text<p>Second {i}</article>" for i in range(6)]
    pages = [PAGE.format(body=f"<aside>Other news {i}</aside>{a}<div class='comments'>nice</div>") for i, a in enumerate(articles)]
    plain = [PAGE.format(body=f"<div class=entry><p>Only {i}</p></div>") for i in range(4)]
    rows = [(i, "http://a.org/x", p, "c") for i, p in enumerate(pages)] + [(10 + i, "http://B.org", p, "c") for i, p in enumerate(plain)]
    rows += [(20, None, None, "c"), (21, "no host", "", "c"), (22, "http://a.org/cut", pages[0][:-20], "c"), (0, "http://a.org/x", pages[0], "c")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = templates.extract_main_text(df).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(text[i] == f"Title {i} & more\nFirst bold text\nSecond {i}" for i in range(6))
    assert all(text[10 + i] == f"Only {i}" for i in range(4))
    assert text[20] == text[21] == "" and text[22] == text[0]
    assert templates.extract_main_text(df.limit(0)).count() == 0


def test_text_that_pages_repeat_is_template_whatever_its_element_is_called(spark):
    notice = "<div class=box><p>We moved to a new address.</div>"
    rows = [(i, f"http://plain.org/{i}", f"<body>{notice}<div class=entry><p>Plain {i}</div></body>") for i in range(30)]
    rows += [(100 + i, f"http://main.org/{i}", f"<body><article><p>Main {i}{notice * (i != 7)}<p>End {i}</article></body>") for i in range(30)]
    # every fifth page is of another kind, with a line of its own beside its element
    rows += [(200 + i, f"http://kinds.org/{i}", "<body>" + "<p>In stock<section class=item></section>" * (i % 5 == 0) + f"<p>Kind {i}</body>")
             for i in range(100)]
    rows += [(300 + i, f"http://copies.org/{i}", "<body><p>Copied often</body>") for i in range(30)]  # one page under many addresses
    got = {r.page_id: r.text for r in templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Plain {i}" and got[100 + i] == f"Main {i}\nEnd {i}" and got[300 + i] == "Copied often" for i in range(30))
    assert all(got[200 + i] == f"Kind {i}" for i in range(100))


def test_one_page_with_unclosed_elements_leaves_the_template_as_it_is(spark):
    page = "<body><nav>Menu {i}</nav><article><p>Main {i}<div class=comments>Nice {i}</div></article><p>Beside {i}</body>"
    pages = [page.format(i=i) for i in range(20)]
    pages[3] = pages[3].replace("</div>", "")
    pages[4] = pages[4].replace("</article>", "")
    pages[5] = pages[5].replace("</nav>", "")
    pages.append("<body><nav>Menu<div class=entry><p>Only text</div></body>")
    rows = [(i, f"http://a.org/{i}", p) for i, p in enumerate(pages)]
    got = {r.page_id: r.text for r in templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Main {i}" for i in range(20)} | {4: "Main 4\nBeside 4", 20: "Menu\nOnly text"}
    assert got == want


def test_quotes_in_attributes_lose_no_text():
    def text(page):
        return templates.main_text(page, set(), set(), set())

    assert text("<p>one</p><p title=Don't>two</p><p>three</p><p>it's four</p>") == "one\ntwo\nthree\nit's four"
    assert text("""<p a="x > y" b = 'z > "' c=">">one</p><p "odd' >two<p a=b"c>three<br/>four<p title="open>five""") == "one\ntwo\nthree four\nfive"
    assert text("1 < 2 and <b>3</b> <a href=x") == "1 < 2 and 3"


@pytest.mark.parametrize("part", ["<a ", "<!", "<!--", "<div>", "<ul class='", "</div", '<p a="', "<script>", "<a b=", "< ", "<i a='\">"])
def test_a_long_page_of_broken_tags_takes_no_longer_than_others(part):
    page, start = "<p>text</p>" + part * ((1 << 20) // len(part)), time.process_time()
    assert templates.main_text(page, set(), set(), set()).startswith("text")
    assert time.process_time() - start < 20  # reading such a part again for each tag would take hours


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in rows],
                                 "vec_id long, embedding array<float>, score int")


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.astype(np.float32)) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(1000 + i, rows[7][1]) for i in range(50)]  # copies tie
    odd = [(2000, None), (2001, [0] * 8), (2002, [None] + [1] * 7), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8), (None, [1] * 8)]
    df = vectors(spark, rows + odd)
    got = {}
    for r in ann.nearest_neighbours(df, df.where("vec_id % 50 = 0 or vec_id = 7 or vec_id > 1999"), k=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i, _ in rows if i % 50 == 0 or i == 7}
    for query, found in got.items():
        own = np.array(dict(rows)[query], float)
        best = sorted((-float(np.array(v, float) @ own), i) for i, v in rows if i != query)[:10]
        assert [i for _, i, _ in sorted(found)] == [i for _, i in best]
        assert np.allclose([s for *_, s in sorted(found)], [-s for s, _ in best])
    assert ann.nearest_neighbours(df.limit(0), df).count() == 0


def test_recall_does_not_fall_in_large_blocks():
    rng = np.random.default_rng(6)
    found = rng.normal(size=(12000, 64))
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    asked = np.arange(len(found) - 100, len(found))  # none of them is a pivot
    result = ann.IndexBlock(np.arange(len(found)), found, found[:ann.PIVOTS]).search(asked, found[asked], 20, ann.RERANK_SHARE).to_pydict()
    exact = found[asked] @ found.T
    exact[np.arange(len(asked)), asked] = -9
    want = {(int(q), int(i)) for q, row in zip(asked, exact) for i in np.argsort(-row)[:20]}
    assert len(want & set(zip(result["query_id"], result["id"]))) >= 0.98 * len(want)


def test_recall_on_many_vectors():
    rng = np.random.default_rng(6)
    found = rng.normal(size=(12000, 64)).astype(np.float32).astype(float)
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    block = ann.IndexBlock(np.arange(len(found)), found, found[:ann.PIVOTS])
    result = block.search(np.arange(100), found[:100], 20, ann.RERANK_SHARE).to_pydict()
    exact = found[:100] @ found.T
    np.fill_diagonal(exact, -9)
    want = {(q, int(i)) for q in range(100) for i in np.argsort(-exact[q])[:20]}
    assert len(want & set(zip(result["query_id"], result["id"]))) >= 0.9 * len(want)
