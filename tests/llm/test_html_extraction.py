"""Tests for HTML main-text extraction. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from forgepulse.llm import jobs
from forgepulse.llm.crf import ChainCRF, compute_marginals
from forgepulse.llm.dom_blocks import parse_leaf_blocks
from forgepulse.llm.html_extraction import (
    extract_main_text,
    labelled_blocks,
    main_text,
    train_extractor,
)
from forgepulse.llm.starter_pages import generate_starter_pages
from tests.llm.corpora import documents

LABELLED_SCHEMA = "html string, main_text string"
ARTICLE_TEXT = "The river rose slowly through the night, and by morning the lower fields were under water."
COMMENT_TEXT = "I grew up near there and remember a flood just like this one, many long years ago now."


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        spark.createDataFrame([(None, None), ("", "")], LABELLED_SCHEMA)
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product([0, 1], repeat=6)))
    weights = np.exp(
        paths @ scores[1:] + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    marginals, transition_counts = compute_marginals(
        scores, np.array([1, 6]), transitions
    )
    assert marginals[1:] == pytest.approx(weights @ paths / weights.sum())
    assert transition_counts[0, 1] == pytest.approx(
        weights @ (np.diff(paths) == 1).sum(axis=1) / weights.sum()
    )
    crf = ChainCRF(dict(zip("abcdef", scores[1:].tolist())), transitions.tolist())
    assert crf.decode([[name] for name in "abcdef"]) == paths[weights.argmax()].tolist()


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p><b>one<br>two<p>th<i>re</i>e</p>four", ["one two", "three", "four"]),
        ("<p> a\n\t&amp;amp;&nbsp;&#x1F600; &lt;p&gt; </p>", ["a &amp; 😀 <p>"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->",
            [],
        ),
        ("</div><ul><li>a<li>b</ul><p hidden>c</p><p>1 < 2", ["a", "b", "1 < 2"]),
    ],
)
def test_parses_block_text_from_irregular_markup(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Daily</h1></header><article>{article}</article><footer>{other}</footer>",
        "<article>{article}<div class='user-comments'><p>{other}</p><p>{other}</p></div></article>",
        "<div class='cookieBar'><p>{other}</p></div><div id=content>{article}</div>",
        "<div class='wrap has-sidebar'><main>{article}<aside><p>{other}</p></aside></main></div>",
        "<form><div role=navigation>{other}</div><div class=post-body>{article}</div></form>",
        "<div><a href=/>Home</a> <a href=/a>News</a></div><div>{article}</div><div>© Daily</div>",
        "<main><article>{article}</article><div id=comments><article><p>{other}</article></div>",
        "{article}",
        "<div class=content-sidebar-wrap><main><article>{article}</article></main></div>",
        "<div class='layout right-sidebar'><article>{article}</article><aside>{other}</div>",
        "<div class='widget Blog'><article>{article}</article></div>",
        "<div class=header-fixed><nav>{other}</nav><article>{article}</article></div>",
        "<article class='post comments-open'>{article}</article><div id=comments>{other}</div>",
        "<article class='story legal'>{article}</article>",
        "<main>{article}<h2>3 Comments</h2><p>{other}</p><p>{other}</p></main>",
        "<main><article>{article}</article><h2>3 Comments</h2><div><p>{other}</p></div></main>",
    ],
)
def test_extracts_article_from_unseen_layouts(model, layout):
    article = (
        f"<h1>Flood</h1><p>{ARTICLE_TEXT}</p><div class=advert>{COMMENT_TEXT}</div>"
    )
    article += f"<p>{ARTICLE_TEXT}<p>So it goes."
    html = layout.format(article=article, other=COMMENT_TEXT)
    assert (
        main_text(html, model) == f"Flood\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}\nSo it goes."
    )


def test_article_anchor_ids_are_not_treated_as_boilerplate(model):
    html = f"<article><h1 id=social-impact>Social impact</h1><p>{ARTICLE_TEXT}"
    html += f"<section id=discussion><h2>Discussion</h2><p>{ARTICLE_TEXT}</section></article>"
    assert (
        main_text(html, model)
        == f"Social impact\n{ARTICLE_TEXT}\nDiscussion\n{ARTICLE_TEXT}"
    )


def test_accuracy_on_held_out_layouts(model):
    wrappers = [
        "<div class='layout left-N'><div><div>{}</div></div></div>",
        "<table id='N-grid'><tr><td class='N'>{}</td></tr></table>",
        "<center class='N-fixed'><div class='N Blog'>{}</div></center>",
    ]
    pages = [
        labelled_blocks(*page)
        for page in generate_starter_pages(300, seed=1, wrappers=wrappers)
    ]
    is_correct = np.concatenate(
        [np.equal(model.decode(features), labels) for features, labels in pages]
    )
    assert is_correct.mean() > 0.98


def test_training_uses_very_long_labelled_pages(spark):
    html = f"<!--{' ' * 300_000}--><article><p>{ARTICLE_TEXT}</p><p class=teaser>{COMMENT_TEXT}</p></article>"
    custom_model = train_extractor(
        spark.createDataFrame([(html, ARTICLE_TEXT)], LABELLED_SCHEMA), num_starters=50
    )
    assert main_text(html, custom_model) == ARTICLE_TEXT


def test_tied_scores_exclude_block():
    assert ChainCRF({}, [[0.0, 0.0], [0.0, 0.0]]).decode([["a"], ["b"]]) == [
        False,
        False,
    ]


def test_learns_new_markup_conventions_from_labelled_pages(spark, model):
    html = f"<article><p>{ARTICLE_TEXT}</p><address>{COMMENT_TEXT}</address><p>{ARTICLE_TEXT}</p></article>"
    custom_model = train_extractor(
        spark.createDataFrame([(html, ARTICLE_TEXT)] * 20, LABELLED_SCHEMA),
        num_starters=50,
    )
    assert COMMENT_TEXT in main_text(html, model) and COMMENT_TEXT not in main_text(
        html, custom_model
    )


def test_handles_edge_case_pages(spark, model):
    long_html = "<article>" + f"<p>{ARTICLE_TEXT}" * 5000
    nested_html = "<article>" + "<div>" * 20_000 + ARTICLE_TEXT
    rows = [
        (1, None),
        (2, ""),
        (3, "<![x <a"),
        (4, long_html),
        (None, nested_html),
        (None, nested_html),
    ]
    pages = documents(spark, rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    texts = [row.text for row in extract_main_text(pages, model).collect()]
    assert texts == [
        "",
        "",
        "",
        "\n".join([ARTICLE_TEXT] * 5000),
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_extracts_exact_article_text_from_generated_pages(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    pages = jobs.read_table(spark, corpus_dir, "pages")
    for row in jobs.page_texts(spark, corpus_dir).join(pages, "page_id").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text.split("\n") == [
            " ".join(unescape(x).split()) for x in fragments if x.strip()
        ]
