"""Tests for main text extraction. The pages, articles and comments defined here are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.tables import get_dataset_dir, read_dataset_rows
from viewmill.errors import DataValidationError
from viewmill.llm.crf import SequenceBatch, LinearChainCRF
from viewmill.llm.main_text import fit_extractor, main_text
from viewmill.llm.page_blocks import extract_leaf_blocks
from viewmill.llm.page_layouts import generate_synthetic_pages
from viewmill.llm.queries import page_texts

FIRST, SECOND, REMARK = (f"{generate_text(seed, 45)}." for seed in range(3))

SEMANTIC_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ margin: 0 }}</style></head>
<body class="has-sidebar"><div id="cookie-banner"><p>We use cookies to improve your stay. <button>Accept</button></div>
<header><h1><a href="/">Site</a></h1><p>News since long ago</p>
<nav><a href="/a">Home</a> <a href="/b">World</a></nav></header>
<main><article><header><h1>The title</h1></header><p>{FIRST}</p><div class="ad-slot">Buy our things today.</div>
<h2>Second part</h2><ul><li>one<li>two</ul><aside><h3>Related</h3><p>{REMARK}</p></aside><p>{SECOND}</p>
<form><label>Your mail</label><input></form>
<section id="comments"><h2>2 comments</h2><article class="comment"><p>{REMARK}</p></article></section></article></main>
<aside><h2>About</h2><p>{REMARK}</p></aside><footer><p>&copy; Site</p></footer></body></html>"""

CLASS_NAMED_HTML = f"""<div id="wrapper"><div class="topMenu"><a href="/">Home</a> | <a href="/x">More</a></div>
<div class="post"><h1>The title</h1><div class="entry-content"><p>{FIRST}
<h2>Second part</h2><ol><li>one</li><li>two</li></ol>
<p>{SECOND}</div><div class="share"><a href="#">Share</a></div></div>
<div class="comments"><div class="comment-body"><p>{REMARK} {REMARK} {REMARK}</p></div></div>
<div class="sidebar"><p>{REMARK}</p></div><div class="site-footer">Imprint and terms</div></div>"""

PLAIN_HTML = f"""<div><a href="/">Home</a> <a href="/x">More</a></div>
<div><h1>The title</h1><p>{FIRST}</p><h2>Second part</h2><ul><li>one<li>two</ul><p>{SECOND}</p></div>
<div><h3>Popular</h3><ul><li><a href="/1">Another story</a><li><a href="/2">Yet another</a></ul></div>
<div>© Site</div>"""

# Written independently of the training layouts to evaluate the extractor on unseen markup.
SITE_LAYOUTS = [
    """<div id="page"><header id="masthead"><p class="site-title"><a href="/">Blog</a></p><nav>{menu}</nav></header>
    <div id="primary"><main><article class="post-7 post type-post status-publish tag-reply category-ads">
    <header class="entry-header"><h1>{title}</h1></header><div class="entry-content"><p>{one}<p>{two}</div>
    <footer class="entry-footer">Posted in <a href="/c">Things</a></footer></article>
    <div id="comments" class="comments-area"><ol><li><article class="comment-body"><p>{aside}</article></ol></div>
    </main></div><footer id="colophon">Proudly hosted</footer></div>""",
    """<div class="navbar">{menu}</div><div class="container"><div class="row"><div class="col-8"><h1>{title}</h1>
    <p class="lead">{one}</p><p>{two}</p></div><div class="col-4"><h4>Archive</h4>{menu}</div></div></div>""",
    """<div role="navigation">{menu}</div><div role="main"><section id="intro"><h1>{title}</h1><p>{one}</p></section>
    <section id="responses"><p>{two}</p></section></div><div role="contentinfo"><p>© The authors</p></div>""",
    """<form id="aspnetForm"><div id="top">{menu}</div><div id="content"><h1>{title}</h1><p>{one}</p><p>{two}</p></div>
    <div id="footer">All rights reserved.</div></form>""",
    """<header>{menu}</header><main class="layout layout--with-rail"><article class="story paywall"><h1>{title}</h1>
    <p>{one}</p><div class="dfp-ad"><span>Advertisement</span></div><p>{two}</p></article>
    <div class="rail"><h2>Most read</h2>{menu}</div></main><footer>{menu}</footer>""",
    """<table><tr><td colspan=2><a href="/">Club</a><tr><td>{menu}<td><h2>{title}</h2><p>{one}<p>{two}</table>
    <center>© Club</center>""",
    """<amp-sidebar>{menu}</amp-sidebar><article><h1>{title}</h1><p>{one}</p>
    <amp-ad><div fallback><p>{aside}</p></div></amp-ad><p>{two}</p></article><amp-consent><p>{aside}</amp-consent>""",
    """<div class="css-1x2y"><nav class="css-9a">{menu}</nav><main class="css-7b"><div class="css-3c"><h1>{title}</h1>
    </div><div class="css-4d"><p>{one}</p></div><div class="css-4d"><p>{two}</p></div></main>
    <footer class="css-5e"><p>{aside}</p></footer></div>""",
    """<div id="siteHeader">{menu}</div><div itemprop="articleBody"><h1>{title}</h1><p>{one}</p>
    <div class="newsletterSignup"><p>Get our letter every week.</p></div><p>{two}</p></div>
    <div id="disqus_thread"><p>{aside}</p></div>""",
    """<dialog open><p>{aside}</p></dialog><article><h1>{title}</h1><p>{one}</p><p>{two}</p></article>
    <section class="related-posts"><article><h3><a href="/x">Another one</a></h3><p>{aside}</p></article></section>""",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extracted(spark, extractor, *pages):
    pages_df = with_conflicting_columns(
        documents(spark, enumerate(pages), "page_id long, html string")
    )
    return [
        text
        for _, text in sorted(
            pages_df.select("page_id", main_text("html", extractor)).collect()
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p> e &amp;lt; &#x1F600;&nbsp;&copy</p>tail",
            ["ab c d", "e &lt; 😀 ©", "tail"],
        ),
        (
            '<script>var t="</p><p>no";</SCRIPT >x<!-- <p>no -->y<a title="a>b">z</a>',
            ["xyz"],
        ),
        (
            "1 < 2 <div hidden><p>no</div><p style='display: none'>no<p>yes<svg><text>no</text></svg>",
            ["1 < 2", "yes"],
        ),
        (
            "<table><tr><td>a<td>b<tr><th>c</table></b></div>d<a href='cut off",
            ["a", "b", "c", "d"],
        ),
        ("<p>&#" + "9" * 5000 + ";<p>&#32;<style>never closed", ["\ufffd"]),
        ("<div><b>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_visible_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_crf_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    batch = SequenceBatch(
        rng.random((5, 4)),
        rng.integers(5, size=7),
        rng.integers(2, size=7),
        np.array([4, 0, 1, 2]),
    )
    crf = LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))

    def score_path(path):
        emission_score = (batch.patterns @ crf.emissions)[batch.pattern, path].sum()
        return emission_score + sum(
            crf.transitions[batch.link[i], path[i - 1], path[i]] for i in (1, 2, 3, 6)
        )

    scores = {path: score_path(path) for path in itertools.product(range(3), repeat=7)}
    assert tuple(crf.decode(batch)) == max(scores, key=scores.get)
    states = rng.integers(3, size=7)
    loss, gradient = crf.loss(batch, states)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(states)]
    )
    delta = LinearChainCRF(
        1e-6 * rng.normal(size=(4, 3)), 1e-6 * rng.normal(size=(2, 3, 3))
    )
    perturbed_loss, _ = LinearChainCRF(
        crf.emissions + delta.emissions, crf.transitions + delta.transitions
    ).loss(batch, states)
    expected = (gradient.emissions * delta.emissions).sum() + (
        gradient.transitions * delta.transitions
    ).sum()
    assert perturbed_loss - loss == pytest.approx(expected, rel=1e-3)


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    article = "\n\n".join(["The title", FIRST, "Second part", "one", "two", SECOND])
    assert (
        extracted(spark, extractor, SEMANTIC_HTML, CLASS_NAMED_HTML, PLAIN_HTML)
        == [article] * 3
    )


def test_keeps_content_with_misleading_attributes_and_removes_inline_ads(
    spark, extractor
):
    a, b, c, d = (f"<p>{generate_text(seed, 45)}.</p>" for seed in range(4))
    classes = "has-comments comments-open no-comments category-discussion ad-free sponsored legal social-media".split()
    ads = [
        '<ins class="adsbygoogle">{}</ins>',
        '<span class="advertisement">{}</span>',
        "<amp-ad>{}</amp-ad>",
    ]
    ads = [ad.format("Buy our things today and save.") for ad in ads]
    articles = [
        *(f'<article class="{name}">{a}{b}{c}{d}</article>' for name in classes),
        f'<article>{a}{b}<section id="discussion">{c}{d}</section></article>',
        *(f"<article>{a}{b}{ad}{c}{d}</article>" for ad in ads),
        *(f"<article>{a}{b.replace(' ', f' {ad} ', 1)}{c}{d}</article>" for ad in ads),
        f'<article>{a}{b}{c}{d}</article><article class="comment"><p>{REMARK} {REMARK}</p></article>',
        f'<article>{a}{b}{c}{d}</article><section id="discussion"><p>{REMARK} {REMARK}</p></section>',
    ]
    full_pages = [
        f'<nav><a href="/">Home</a></nav>{article}<footer>© Site</footer>'
        for article in articles
    ]
    expected = "\n\n".join(f"{generate_text(seed, 45)}." for seed in range(4))
    actual = extracted(spark, extractor, *articles, *full_pages)
    assert [i for i, text in enumerate(actual) if text != expected] == []


def test_generalizes_to_common_site_generator_layouts(spark, extractor):
    menu = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
    template_vars = {
        "menu": menu,
        "title": "A short title",
        "one": FIRST,
        "two": SECOND,
        "aside": REMARK,
    }
    actual = extracted(
        spark, extractor, *[layout.format(**template_vars) for layout in SITE_LAYOUTS]
    )
    assert actual.count(f"A short title\n\n{FIRST}\n\n{SECOND}") >= 0.8 * len(
        SITE_LAYOUTS
    )


def test_block_f1_on_held_out_layouts(spark, extractor):
    rows = (
        generate_synthetic_pages(spark, 300, seed=1)
        .select("main_text", main_text("html", extractor))
        .collect()
    )
    expected, actual = (
        [set(row[col_index].split("\n\n")) for row in rows] for col_index in (0, 1)
    )
    true_positives = sum(len(a & b) for a, b in zip(expected, actual))
    assert 2 * true_positives / sum(map(len, expected + actual)) > 0.98


def test_handles_empty_duplicate_and_very_long_pages(spark, extractor):
    paragraphs = [generate_text(seed, 30) + "." for seed in range(5000)]
    long_page = (
        f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    boilerplate_page = "<nav><a href=/>Home</a></nav><footer>© Site</footer>"
    plain_page = f"<p>{FIRST}</p>"
    actual = extracted(
        spark,
        extractor,
        None,
        "",
        boilerplate_page,
        plain_page,
        plain_page,
        FIRST,
        long_page,
    )
    assert actual == ["", "", "", FIRST, FIRST, FIRST, "\n\n".join(paragraphs)]
    assert extracted(spark, extractor) == []


def test_extractor_learns_from_training_labels(spark):
    template = "<article><p>{}</p></article><aside><p>{}</p></aside>"
    labelled_rows = [
        (
            template.format(generate_text(seed, 20), generate_text(-seed, 20)),
            generate_text(-seed, 20),
        )
        for seed in range(1, 30)
    ]
    schema = "html string, main_text string"
    aside_extractor = fit_extractor(
        documents(spark, [*labelled_rows, (None, "x"), ("", "")], schema)
    )
    assert extracted(spark, aside_extractor, template.format(FIRST, SECOND)) == [SECOND]
    with pytest.raises(DataValidationError):
        fit_extractor(documents(spark, [], schema))


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_dataset_rows(get_dataset_dir("sf0.01"), "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pages
    ]
    assert sorted(page_texts(spark, get_dataset_dir("sf0.01")).collect()) == sorted(
        expected
    )
