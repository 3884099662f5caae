"""Tests for main-text extraction on synthetic HTML pages and the sample dataset."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from starcast.llm import jobs
from starcast.llm.html_extraction import extract_main_text
from tests.llm.support import sentences
from tests.support import assert_same_rows, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, ASIDE = (sentences(seed, 4) for seed in range(4))
MENU = "<ul>" + "<li><a href='/x'>Home page, and more.</a>" * 30 + "</ul>"
STORY = f"<h1>Title</h1><p>{ONE}<p>{TWO}"
STORY_TEXT = f"Title {ONE} {TWO}"
NOTE = sentences(9, 1)
COMMENTS = f"<div class='k'><b>Kim</b>, 3 May<p>{ASIDE * 2}</p></div>" * 5

CASES = {
    "declared parts": (
        f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <body class="has-sidebar"><header><p>{ASIDE}</p></header><nav>{MENU}</nav><!-- {ASIDE} -->
        <div id="cookie-notice">{ASIDE}</div><main><article><header><h1>Title</h1></header>
        <p>{ONE}<span class="ad">Buy <span>it</span> now.</span></p>
        <div class="ad-slot">{ASIDE}</div>
        <form><p>{ASIDE}</p></form><p hidden>{ASIDE}</p><p>No.</p></article><aside>{ASIDE}</aside>
        <section class="comments"><article><p>{ASIDE * 9}</p></article></section></main>
        <footer>{ASIDE}</footer>""",
        f"Title {ONE} No.",
    ),
    "ratios alone": (
        f"""<body><div class="a">{MENU}</div><div class="b"><p>{sentences(9, 1)}</p></div>
        <div class="c"><h2>Title</h2><p>{ONE}<p>{TWO}<ul><li>one<li>two</ul>
        <table><tr><td>3<td>4</table><blockquote><p>Quite</p></blockquote><p>{THREE}</div>
        <div class="d">Copyright 2020. All rights reserved.</div></body>""",
        f"Title {ONE} {TWO} one two 3 4 Quite {THREE}",
    ),
    "a short article beside longer text": (
        f"<div class='x'>{sentences(8, 1)}</div><article><p>Yes, it is so.</p></article>",
        "Yes, it is so.",
    ),
    "layout names around the story": (
        f"""<div class="page sidebar-left"><article class="post comments-open">{STORY}</article>
        <div class="sidebar"><p>{ASIDE * 9}</div></div><div>Copyright 2020.</div>""",
        STORY_TEXT,
    ),
    "a headline in a banner": (
        f"<div class='banner'><h1>Site</h1><p>{ASIDE}</div><div>{STORY}</div>",
        STORY_TEXT,
    ),
    "nothing but a banner": (
        "<div class='banner'><h1>Site</h1><p>All the news.</div>",
        "",
    ),
    "long comments without a name": (
        f"<div>{STORY}</div><div id='z'>{COMMENTS}</div>",
        STORY_TEXT,
    ),
    "comments without a name in the main part": (
        f"<main><article>{STORY}</article><section>{COMMENTS}</section></main>",
        STORY_TEXT,
    ),
    "signed parts of the story": (
        f"<article>{STORY}" + f"<div><b>Kim:</b><p>{THREE}</div>" * 2,
        f"{STORY_TEXT} Kim: {THREE} Kim: {THREE}",
    ),
    "sections apart from the headline": (
        f"<main><div>{STORY}</div>" + f"<section><h2>Part</h2><p>{THREE}</section>" * 2,
        f"{STORY_TEXT} Part {THREE} Part {THREE}",
    ),
    "containers that all look alike": (
        f"<div>{MENU}</div><div><p>{NOTE}</div><div>{STORY}</div><div><p>{NOTE}</div>",
        STORY_TEXT,
    ),
    "a table as layout": (
        f"<table><tr><td>{MENU}<td>{STORY}<td><p>{NOTE}<tr><td>Copyright 2020</table>",
        STORY_TEXT,
    ),
    "comments in a container like the story's": (
        f"<div class=c1>{STORY}</div><div class=c2>{COMMENTS}</div>",
        STORY_TEXT,
    ),
    "comments below a headline of second rank": (
        f"<div>{STORY.replace('h1>', 'h2>')}</div><div>{COMMENTS}</div>",
        STORY_TEXT,
    ),
    "a headline apart from the paragraphs": (
        f"<div><h1>Title</h1><div class=t><p>{ONE}</div><div class=t><p>{TWO}</div></div>",
        STORY_TEXT,
    ),
    "the name of the site above a menu": (
        f"<div><h1>Site</h1></div><div>{MENU}</div><div><p>{ONE}<p>{TWO}</div>",
        f"{ONE} {TWO}",
    ),
    "a paragraph that is a menu": (
        f"<div><p>{'<a href=x>Home</a> | ' * 3}{STORY}<p>{'<a href=x>See</a> also ' * 3}</div>",
        f"{STORY_TEXT} See also See also See also",
    ),
    "names in camel case": (
        f"<article>{STORY}<div class=adSlot>{ASIDE}</div><div id=userComments><p>{ASIDE}</div>",
        STORY_TEXT,
    ),
    "references, inline tags and breaks": (
        "<p>Fish &amp;\n\t chips&#33; <b>un<i>clos</b>ed &lt;b&gt;<br>next <a href=x>link</a>",
        "Fish & chips! unclosed <b> next link",
    ),
    "a form around the page": (f"<form><article><p>{ONE}</p></article></form>", ONE),
    "stray end tags": (
        f"</div></p><p>{ONE}</span></p></article><p>{TWO}",
        f"{ONE} {TWO}",
    ),
    "deep nesting": ("<article>" + "<div>" * 5_000 + ONE, ONE),
    "very long": (f"<p>{ONE}</p>" * 5_000, " ".join([ONE] * 5_000)),
    "plain text": (ONE, ONE),
    "only furniture": (f"<nav>{MENU}</nav><footer>{ASIDE}</footer>", ""),
    "broken declarations": ("<![weird[ x ]]><?php ?><!><p", ""),
    "an endless reference": (f"<p>a&#{'9' * 5_000};", "a\N{REPLACEMENT CHARACTER}"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(None, name, markup) for name, (markup, _) in CASES.items()]
    pages_df = create_df(spark, rows, PAGES_SCHEMA).withColumn("text", lit("mine"))
    return {row.url: row.text for row in extract_main_text(pages_df).collect()}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


@pytest.mark.parametrize("copies", [0, 2])
def test_returns_one_row_per_input_row(spark, copies):
    result_df = extract_main_text(
        create_df(spark, [(1, None, "<p>Hi")] * copies, PAGES_SCHEMA)
    )
    assert_same_rows(result_df, [(1, None, "Hi")] * copies)


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in jobs.read_corpus_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(jobs.html_main_text(spark, medium_dir), expected)
