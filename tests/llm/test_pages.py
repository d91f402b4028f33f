"""Tests for main-text extraction on synthetic pages. Inference is checked by enumerating all label assignments."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.pages.dom import parse
from quayside.llm.pages.extraction import (
    extract_main_text,
    starter_model,
    train_content_model,
)
from quayside.llm.pages.starter_pages import generate_synthetic_pages
from quayside.llm.pages.tree_model import Forest, sum_product
from tests.llm.corpus import documents, random_prose, read_corpus_rows

FIRST, SECOND, ASIDE = (random_prose(random.Random(seed), 4) for seed in range(3))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
STORY = (
    f"<h1>A title of five words</h1><p>{FIRST}<p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
)
LAYOUTS = [
    f"""<header><h1>Site</h1>{MENU}</header><main><article>{STORY}<aside><p>{ASIDE}</p></aside></article>
    <section id="comments"><h3>Replies</h3><article><p>{ASIDE * 5}</p></article></section></main><footer>{ASIDE}""",
    f"""<div class="cookie-bar">{ASIDE}</div><div id="menu">{MENU}</div><div class="post">{STORY}
    <div class="ad">{ASIDE}</div><form><p>Sign up here</p></form></div><div class="sidebar"><p>{ASIDE}</p></div>""",
    f'<main><article>{STORY}<section id="comments"><article><p>{ASIDE * 9}</p></article></section></article></main>',
    f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}</div><div>All rights reserved</div>",
    f"<table><tr><td>{MENU}</td><td>{STORY}</td></tr></table><div>All rights reserved</div>",
]


def extract_texts(spark, pages: list[str | None], model) -> list[str]:
    pages_df = documents(
        spark,
        [(*row, 1) for row in enumerate(pages)],
        "page_id long, html string, text int",
    )
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


def test_query_extracts_exact_article_text(spark, small_tables):
    expected = []
    for row in read_corpus_rows(small_tables, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted(
        map(tuple, queries.main_texts(spark, small_tables).collect())
    ) == sorted(expected)


def test_extracts_same_text_from_different_layouts(spark):
    expected = f"A title of five words\n\n{FIRST}\n\nYes.\n\nMore\n\n{SECOND}"
    assert extract_texts(spark, LAYOUTS, starter_model()) == [expected] * len(LAYOUTS)


def test_handles_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<script>var p = '<p>no</p>'</script><style>p {}</style><!-- no -->": "",
        f"<nav>{MENU}</nav><footer>{ASIDE}</footer>": "",
        "<article><p>Fish &amp;\n ch<b>ip</b>s&#33;<br>&lt;p&gt;</span><p hidden>no": "Fish & chips! <p>",
        "<article>" + f"<p>{FIRST}</p>" * 3000: "\n\n".join([FIRST] * 3000),
        "<div>" * 3000 + f"<article><p>{FIRST}</p><![odd]></article>": FIRST,
        f"<article><p>{FIRST}&#{'9' * 5000};": FIRST + "\ufffd",
        f"<article><p>{FIRST}</p><!-- cut off": FIRST,
        f'<article><p>{FIRST} <a href="/cut': FIRST,
        f"<article><p>{FIRST} 1 < 2": f"{FIRST} 1 < 2",
        f'<article><p>{FIRST} <span class="ad">Buy this now</span> {SECOND}</p></article>': f"{FIRST} {SECOND}",
        FIRST: FIRST,
    }
    assert extract_texts(spark, list(expected_by_page), starter_model()) == list(
        expected_by_page.values()
    )


def test_block_classification_accuracy_on_held_out_pages():
    pages = generate_synthetic_pages(150, seed=1)
    blocks = starter_model().text_blocks(page for page, _ in pages)
    is_correct = [
        (probability >= 0.5) == (text in main_text.split("\n\n"))
        for (_, main_text), page_blocks in zip(pages, blocks)
        for text, probability in page_blocks
    ]
    assert np.mean(is_correct) >= 0.97


def test_model_learns_content_from_custom_labels(spark):
    def make_page(comment):
        return f"<article>{STORY}</article><div class='comments'><p>{comment}</p></div>"

    comments = [random_prose(random.Random(seed), 2) for seed in range(10, 30)]
    training_rows = [(make_page(comment), comment) for comment in comments] + [
        (None, "x"),
        ("<p>x", None),
    ]
    model = train_content_model(
        documents(spark, training_rows, "html string, text string")
    )
    assert extract_texts(spark, [make_page(ASIDE)], model) == [ASIDE]


def test_message_passing_computes_exact_marginals():
    forest = Forest([parse("<div><p>a</p>b</div>"), parse("c")], {})
    rng = np.random.default_rng(1)
    n_nodes = len(forest.parents)
    potentials = rng.normal(size=(n_nodes, 3))
    transitions = rng.normal(size=(3, 3))
    states = np.array(list(product(range(3), repeat=n_nodes)))
    children = np.flatnonzero(forest.parents >= 0)
    scores = potentials[np.arange(n_nodes), states].sum(axis=1)
    weights = np.exp(
        scores
        + transitions[states[:, forest.parents[children]], states[:, children]].sum(
            axis=1
        )
    )

    marginals, transition_counts, log_z = sum_product(forest, potentials, transitions)

    np.testing.assert_allclose(
        marginals, np.einsum("l,lns->ns", weights / weights.sum(), np.eye(3)[states])
    )
    np.testing.assert_allclose(
        transition_counts.sum(axis=0), marginals[children].sum(axis=0)
    )
    assert log_z == pytest.approx(np.log(weights.sum()))
