"""Page and vector operators against plain versions of the same rules."""

from __future__ import annotations

import hashlib

import numpy as np

from dealerlake.llm import page_text, vector_dedup, warc
from dealerlake.session import new_run_folder

PAGE = """<!DOCTYPE html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><a>menu</a></nav>
<div class="cookie-notice">accept</div><div class="x1">shown on each page</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
line<br>goes on<p>Text %d</p><form>mail</form><section id="comments"><p>a reader</p></section></article><footer>end</footer></body>"""


def test_page_text_keeps_the_article_alone(spark):
    rows = [(k, f"http://Site.example/{k}", PAGE % k, "other") for k in range(6)] + [(8, None, None, ""), (9, "http://b.example", "", ""), (10, "x", "just <i>text", "")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {k: f"Title & more\n\nFirst bold line goes on\n\nText {k}" for k in range(6)} | {8: "", 9: "", 10: "just text"}


def texts(spark, pages):
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_articles_stay_whatever_else_their_names_say(spark):
    pages = ['<article class="post tag-search category-social"><p>one %d</article>', '<div class="content has-sidebar"><p>two %d</div>', "<head><meta charset=utf-8><body><p>three %d"]
    for n in (1, 5):
        assert texts(spark, [(f"http://{k}.example", html % i) for k, html in enumerate(pages) for i in range(n)]) == [f"{word} {i}" for word in ("one", "two", "three") for i in range(n)]


def test_articles_come_without_what_surrounds_them_on_any_number_of_pages(spark):
    """Comments, adverts and menus are made up for each page, so they differ as much as the articles do."""
    page = """<ul class="main-menu"><li>menu %d</ul><div class="ad">advert %d</div><div class="sidebar widget"><p>aside %d</div><div class="q"><p>Part %d</div><div class="r"><p>same</div>
<article class="post related"><p>Story %d<div class="entry-text"><p>our terms</div></article><div class="post-comments"><article class="comment-body">reader %d</article></div><footer>end %d"""
    for n in (1, 3, 10):
        repeated = "same\n\n", "\n\nour terms"
        found = texts(spark, [("http://many.example", page.replace("%d", str(k))) for k in range(n)])
        assert found == [f"Part {k}\n\n{repeated[0] * (n < 4)}Story {k}{repeated[1] * (n < 4)}" for k in range(n)]


def test_only_content_in_a_form_is_kept_if_a_page_has_nothing_else():
    assert page_text.Page('<form><nav>menu</nav><div class="content">one</div></form>').text(set()) == "one"
    assert page_text.Page("<form>mail</form><nav>menu</nav>").text(set()) == ""


def test_break_hints_add_no_space_and_formulas_stay():
    assert page_text.Page("<p>super<wbr>cali <math><mi>x</mi><mo>=</mo><mn>1</mn></math> end").text(set()) == "supercali x=1 end"


def test_text_after_an_unclosed_or_self_closed_tag_stays():
    for tag in ("<svg/>", '<svg class="a" />', "<button>", "<select>", "<math>", "<button-group>", "<script/>", '<iframe src="a"/>'):
        assert page_text.Page(f"<p>one {tag} two<p>three <button>no</button><svg><path d='a'/></svg>four").text(set()).split() == ["one", "two", "three", "four"], tag
    assert page_text.Page("<p>one<script src=a/>if (a</b/) <p>no").text(set()) == "one"


def test_numbered_nodes_are_one_node_of_the_site(spark):
    page = '<div id="post-%d"><p>Story %d<div class="q"><p>same</div></div><div class="comments"><div id="comment-%d"><p>yes</div></div><div id="a1b2c3d%d"><p>same</div>'
    pages = [("http://a.example", page.replace("%d", str(k))) for k in range(12)]
    assert texts(spark, pages) == [f"Story {k}" for k in range(12)]
    tree = page_text.style_tree(spark.createDataFrame(pages, "site string, html string"))
    assert {r["path"] for r in tree.collect()} == {"/div.post-", "/div.post-/div.q", "/div.comments", "/div.comments/div.comment-", "/div"}
    assert [sorted(r["repeated"]) for r in page_text.repeated_paths(tree).collect()] == [["/div", "/div.post-/div.q"]]


def test_archives_store_equal_payloads_once(spark):
    long = "<p>ü\r\n\r\nWARC/1.1" + "x" * 100
    rows = [(3, "u3", long), (1, "u1", long), (2, None, "short"), (4, "u4", "short"), (5, "u5", None), (1, "u1", long)]
    folder = new_run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, records=2)
    found = sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload"]) for r in warc.read_archives(spark, folder).collect())
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (long, "short", "")}
    assert found == [(1, "response", None, digest[long], long)] * 2 + [(2, "response", None, digest["short"], "short"), (3, "revisit", 1, digest[long], None),
                                                                      (4, "response", None, digest["short"], "short"), (5, "response", None, digest[""], "")]


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [(k, (base[k % 20] + rng.normal(size=16) * 0.08).tolist(), k % 2) for k in range(60)]
    rows += [(70, rows[0][1], 0), (71, [2 * x for x in rows[0][1]], 0), (72, [0.0] * 16, 0), (73, None, 0), (74, [float("nan")] * 16, 0), (75, [None] * 16, 0), (76, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), rows


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART", 3)  # so that cells are split
    table, rows = vectors(spark)
    known = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w, other in known if i != j and label == other and v @ w >= 0.98} for i, v, label in known}
    low = {i: i for i, _, _ in rows}
    for _ in known:
        low |= {i: min([low[i], *(low[j] for j in near)]) for i, near in links.items()}
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.link_vectors(table).collect()}
    assert found == {i: (len(links.get(i, ())), low[i], low[i] == i) for i, _, _ in rows}
