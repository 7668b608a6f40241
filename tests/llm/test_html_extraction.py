import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablelab.llm import jobs
from tablelab.llm.html_blocks import parse_leaf_blocks
from tablelab.llm.html_extraction import (
    featurize_blocks,
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from tablelab.llm.lstm import BiLstm, train
from tablelab.llm.page_layouts import SyntheticPageGenerator
from tests.llm.corpora import LONG_TEXT, random_text
from tests.support import assert_same_rows

TITLE = random_text(1, 6)
FIRST, SECOND, OTHER = (random_text(n_words, n_words) + "." for n_words in (45, 60, 25))
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"

# Synthetic pages that contain the same article in different layouts.
LAYOUTS = {
    "semantic": f"""<body><header><h1>Daily Paper</h1><nav>{LINKS}</nav></header>
        <div id="cookieBanner"><p>{OTHER}</p><button>OK</button></div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot"><p>{OTHER}</p></div><p>{SECOND}</p><footer>{OTHER}</footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{OTHER}</p></article></section>
        </main><aside><p>{OTHER}</p></aside><form><label>{OTHER}</label></form>
        <footer>©</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="top-menu">{LINKS}</div>
        <div class="page with-sidebar"><div class="post-body">{STORY}</div>
        <div class="comment-list"><div class="content"><p>{OTHER}</p></div></div>
        <div id="sidebar"><h3>About</h3><p>{OTHER}</p></div></div>
        <div class="foot">Imprint</div>""",
    "unmarked": f"""<body><div class="x1">{LINKS}</div><div class="x2">{STORY}</div>
        <div class="x3"><h3>Most read</h3>{LINKS}</div><div>© All rights reserved.</div>""",
    "table": f"""<body><table><tr><td>{LINKS}</td><td>{STORY}</td><td>{LINKS}</td></tr></table>
        <div><a href=/c>Contact</a> | <a href=/d>Terms</a></div>""",
    "inside a form": f"<body><form><nav>{LINKS}</nav><article>{STORY}</article></form>",
    "wrapper named after its sidebar": f"""<body><div class="site sidebar-left">
        <div id="sidebar">{LINKS}<div class="content"><p>{OTHER}</p></div></div>
        <div id="content">{STORY}</div></div>""",
    "menu left open": f"<body><nav>{LINKS}<main>{STORY}</main><footer>{OTHER}</footer>",
    "title in a header": f"""<body><div class="topnav">{LINKS}</div><div class="post comments-open">
        <div class="entry-header"><h1 id="search-and-share">{TITLE}</h1></div>
        <p>{FIRST}</p><div class="adbox">{OTHER}</div><p>{SECOND}</p></div>""",
    "comments as articles": f"""<body><nav>{LINKS}</nav><article>{STORY}
        <section><h2>Comments</h2>{f"<article><p>{OTHER}</p></article>" * 2}</section></article>""",
    "teasers as articles": f"""<body><nav>{LINKS}</nav><article>{STORY}</article>
        <div>{f"<article><h3><a href=/e>{TITLE}</a></h3><p>{OTHER}</p></article>" * 3}</div>""",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return fit_block_labeller(spark.read.parquet(f"{sample}/pages.parquet"))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp; b&#x21;&nbsp;&lt;i&gt; &amp;amp;", ["a & b! <i> &amp;"]),
        ("<p> in<b>side</b>\n\t a<br>word <p>next", ["inside a word", "next"]),
        ("<div>before<p>within</p>after</div>", ["before", "within", "after"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><P>x',
            ["x"],
        ),
        ("<p title='a>b'>1 < 2 <3</p></span></div>", ["1 < 2 <3"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<svg><text>f</text></svg>g",
            ["aeg"],
        ),
        (
            '<div style="display: none"><p>unseen</div>seen<script>never closed',
            ["seen"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", [*"abcde"]),
        ("\ufeff<p>&#" + "9" * 5000 + ";<p>cut <a href=", ["\ufffd", "cut"]),
        (
            '<p>a <span class="ad">buy</span>b <a class="sponsored" href=/>c</a>',
            ["a b c"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(11),
)
def test_parses_leaf_blocks(page, expected):
    assert [block.text for block in parse_leaf_blocks(page)] == expected


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(*(rng.normal(0, 0.5, w.shape) for w in BiLstm.random(4, 3, rng)))
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    offsets = [0, 2, 2, 8, 9]

    def loss(weights):
        logits = BiLstm(*weights).logits(features, np.array(offsets))
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for param_idx, grad in enumerate(
        model.gradient(features, np.array(offsets), labels)
    ):
        delta = 1e-6 * rng.normal(size=grad.shape)
        perturbed = [w + delta if i == param_idx else w for i, w in enumerate(model)]
        assert loss(perturbed) - loss(model) == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(1)
    signs = rng.choice([-1.0, 1.0], (300, 2))
    features = np.zeros((300, 8, 2), np.float32)
    features[..., 0], features[:, [0, -1], 1] = 1, signs
    labels = (signs > 0).all(axis=1).repeat(8)
    offsets = 8 * np.arange(301)
    model = train(
        features.reshape(-1, 2), offsets, labels.astype(np.float32), 15, seed=0
    )
    assert ((model.logits(features.reshape(-1, 2), offsets) > 0) == labels).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(labeller, layout):
    [text] = predict_main_texts([parse_leaf_blocks(LAYOUTS[layout])], labeller)
    assert text.split("\n") == [TITLE, FIRST, SECOND]


def test_labeller_accuracy_on_held_out_synthetic_pages(labeller):
    generator = SyntheticPageGenerator(
        random_text(9, 5000, "ka lo mi zu").split(), seed=1
    )
    is_correct = []
    for _ in range(200):
        blocks, labels = generator.labelled()
        logits = labeller.logits(featurize_blocks(blocks), np.array([0, len(blocks)]))
        is_correct.extend((logits > 0) == labels)
    assert np.mean(is_correct) > 0.98


def test_job_extracts_article_from_every_page(spark, large_sample):
    def extract_article(page):
        article_html = page[page.index("<article>") : page.index("</article>")]
        blocks = (
            re.sub("<[^>]*>", "", part)
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = pq.read_table(f"{large_sample}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert_same_rows(jobs.page_main_texts(spark, large_sample), expected)


def test_handles_edge_case_rows(labeller, table):
    paragraphs = [random_text(seed, 12) + "." for seed in range(3000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS}</nav>", ""),
        (None, "u", f"<article><p>{LONG_TEXT}</article>", LONG_TEXT),
        (5, "u", "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(6, "u", FIRST, FIRST)] * 2,
    ]
    pages_df = table("page_id long, url string, html string, text string", cases)
    actual_df = extract_main_text(pages_df, labeller).drop("n_blocks")
    assert_same_rows(
        actual_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
