"""Tests for main-text extraction, using synthetic pages written independently of the default model's training set."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, table, with_clashing_columns
from tests.support import assert_same_rows, read_stored_rows, collect_tuples
from wayside.llm.extraction import extract_main_text, starter_model, train_extractor
from wayside.llm.kernels.tree_model import edge_marginals
from wayside.llm.queries import page_texts

PAGE_COLUMNS = "page_id bigint, html string"
TITLE = "Bridge reopens after two years"
FIRST = "The old bridge over the river opened again on Monday, after repairs that took twice as long as planned."
SECOND = "Drivers had been using a ferry, which carried forty cars an hour. It will now be sold, the council said."
REMARK = "I have waited for this for a long time, and I must say that the ferry was far more pleasant than the road."
LINKS = '<a href="/a">Home</a> <a href="/b">Local news</a> <a href="/c">Weather</a>'
HTML_FRAGMENTS = "< > </ <p> </p> <li> <td> <a href= ' \" <!-- <script> <br> </div> <div> &# x".split()

LAYOUTS = {
    "semantic": f"""<title>{TITLE} - Gazette</title><header><h1>Gazette</h1><p>All the news of the valley.</p></header>
        <nav>{LINKS}</nav><main><article><header><h1>{TITLE}</h1></header><p>{FIRST}<aside>{REMARK}</aside><p>{SECOND}
        <footer>Filed under roads.</footer><section id="comments"><article><p>{REMARK}</p></article></section></article>
        </main><form><p>Get our letter every week.</p><input></form><footer><p>Printed in the valley.</p></footer>""",
    "class names": f"""<div id="cookieBanner">This site remembers your visit.</div><div class="topMenu">{LINKS}</div>
        <div class="layout with-sidebar"><div class="story"><h2>{TITLE}</h2><p>{FIRST}</p>
        <div class="ad-slot">Buy a boat today, and pay next year.</div><p>{SECOND}</p></div>
        <div class="sidebar"><p>{REMARK}</p></div></div><div class="comment-list">{f"<p>{REMARK}</p>" * 6}</div>""",
    "no hints": f"""<title>{TITLE}</title><div class="q1">{LINKS}</div><div class="q2"><div class="q3"><h1>{TITLE}</h1>
        <div>{FIRST}</div><div>{SECOND}</div></div><div class="q4"><h3>Popular</h3>{LINKS}</div></div>
        <div class="q5">{f'<div class="q6"><a href="/u">kim</a><p>{REMARK}</p></div>' * 4}</div>
        <div class="q7">&copy; Gazette</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<tr><td>Copyright Gazette</table>""",
}


def extract(page: str) -> str:
    return starter_model().extract(pa.array([page]))[0].as_py()


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([0, 0, 1, 1, 0, 5])
    levels = [np.array([0, 5]), np.array([1, 4]), np.array([2, 3])]
    potentials = np.random.default_rng(0).normal(0, 2, (6, 3, 3))
    expected = np.zeros((6, 3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edges = (
            np.arange(6),
            np.where(parents == np.arange(6), 0, states[parents]),
            states,
        )
        expected[edges] += np.exp(potentials[edges].sum())
    assert np.allclose(
        edge_marginals(parents, levels, potentials), expected / expected[0].sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract(LAYOUTS[layout]) == f"{TITLE}\n\n{FIRST}\n\n{SECOND}"


def test_decodes_entities_and_normalizes_whitespace():
    page = f"""<article><H1>Fish &amp;\n chips</H1><script>say("</p><p>")</script><!-- <p>gone</p> -->
        <p title="a > b">{FIRST} 1 < 2,<br>un<b>bro</b>ken&nbsp;&#233; &lt;i&gt;<span hidden>unseen</span></p>
        <ul><li>One<li>Two</ul><p style="display: none">unseen<p>{SECOND}"""
    assert (
        extract(page)
        == f"Fish & chips\n\n{FIRST} 1 < 2, unbroken é <i>\n\nOne\n\nTwo\n\n{SECOND}"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract("".join(fragments)).split("\n\n")
    )


def test_sample_pages(spark, medium_data):
    expected = []
    for page in read_stored_rows(medium_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_data), expected)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        *[(f"😀 {FIRST}", f"😀 {FIRST}")] * 2,
        ("<div>" * 3000 + f"<p>{FIRST}", FIRST),
        (
            f"<nav>{LINKS}</nav><article>" + f"<p>{FIRST}" * 10_000,
            "\n\n".join([FIRST] * 10_000),
        ),
    ]
    pages_df = with_clashing_columns(
        table(spark, PAGE_COLUMNS, [(None, page) for page, _ in cases])
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "'x' AS n_chars")
    )
    assert_same_rows(
        result_df.select("html", "text", "n_chars"),
        [(page, text, len(text)) for page, text in cases],
    )
    assert collect_tuples(extract_main_text(table(spark, PAGE_COLUMNS, []))) == []


def test_extractor_learns_from_custom_labels(spark):
    rng = Random(0)
    pairs = [(prose(rng, 20), prose(rng, 20)) for _ in range(41)]
    layout = "<article><p>{}</p></article><div class=comments><p>{}</p></div>"
    pages = [(layout.format(article, comment), comment) for article, comment in pairs]
    model = train_extractor(
        table(spark, "html string, text string", [*pages[1:], (None, None)]), steps=60
    )
    result_df = table(spark, "html string", pages[:1]).select(
        model.main_text("html"), model.blocks("html")
    )
    ((text, blocks),) = collect_tuples(result_df)
    assert text == pairs[0][1]
    assert [(block["text"], round(block["marginal"])) for block in blocks] == list(
        zip(pairs[0], (0, 1))
    )
