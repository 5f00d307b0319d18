"""Tests for wrapper inference and main-text extraction. Sites and malformed HTML are synthetic."""

import html
import random
import re
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import read_corpus_table, random_prose, with_colliding_columns
from tests.support import collect_sorted_rows
from tillhouse.llm import html_extraction, wrappers
from tillhouse.llm.html_tokens import TextToken, tokenize
from tillhouse.llm.main_content import extract_main_blocks

FRAGMENTS = "<p> </p> <div> </div> <li> <ul> </ul> <h2> <td> <tr> <b> </b> <br> <hr> x y z".split()
TAG_SOUPS = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=40).map(
    " ".join
)


def infer_wrapper(*pages):
    def merge_wrappers(wrapper, other):
        wrappers.merge_term(wrapper, other)
        return wrappers.from_json(wrappers.to_json(wrapper))

    return reduce(
        merge_wrappers,
        (wrappers.build_page_wrapper(tokenize(page), False) for page in pages),
    )


def blocks(page, *other_pages):
    return extract_main_blocks(
        wrappers.build_page_wrapper(tokenize(page), True),
        infer_wrapper(page, *other_pages),
    )


def make_pages(spark, urls, pages):
    string_columns = {
        "url": pa.array(urls, pa.string()),
        "html": pa.array(pages, pa.string()),
    }
    return spark.createDataFrame(
        pa.table({"n": pa.array(range(len(urls)), pa.int64()), **string_columns})
    )


def test_mismatches_become_slots_optionals_and_repeated_groups():
    wrapper = infer_wrapper(
        "<h1>Shop</h1><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><p>Sale!</p><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>x<li>y</ul>",
    )
    assert str(wrapper) == (
        "<h1>#fixed</h1> (<p>#fixed</p>)? <dl>(<dt>#slot</dt> <dd>#slot</dd>)+</dl> "
        "(<ul>(<li>#fixed</li>)+</ul>)?"
    )


def test_removes_boilerplate_using_markup_alone():
    page = """<!doctype html><title>T</title><style>p {}</style><script>"<p>no</p>"</script>
        <form id=page><header><h1>Site</h1></header><nav>Menu</nav><div class=cookieNotice>Yum</div>
        <main class="has-sidebar"><article><header><h1>Head&shy;line &amp;amp; more</h1></header>
        <P title="a > b">One <b>bold</b>ly\n\t said<br>thing<svg><g>icon</g></svg>.<!-- <p>x -->
        <div class="ad-slot">Buy</div><p hidden>Secret<p>1 < 2 <span class=ad><span>A</span>d</span>
        <h2 id=related-work>Work</h2><ul><li>first<li>second</ul><form>Sign up</form>
        <section><article>A comment</article></section></article>
        <div id=comments><article><p>Another</article></div></main>
        <aside><article>Teaser</article></aside><footer>&copy;</footer></form>"""
    leading_blocks = ["Head\xadline &amp; more", "One boldly said thing.", "1 < 2"]
    expected = [*leading_blocks, "Work", "first", "second"]
    assert blocks(page) == expected


def make_non_semantic_site(n_pages):
    """Return (page, expected article blocks) pairs for a site without semantic markup."""
    rng, site = random.Random(0), []
    for page_index in range(n_pages):
        article = [
            f"Title {page_index}",
            *(random_prose(rng, 30) for _ in range(2 + page_index % 4)),
        ]
        links = "".join(
            f"<li><a href=/{n}>{random_prose(rng, 1)}</a>"
            for n in range(3 + page_index % 2)
        )
        offer = "<div class=c>Offer of the week</div>" * (page_index % 2)
        body = "".join(f"<p>{paragraph}" for paragraph in article[1:])
        page = (
            f"<div class=a><ul>{links}</ul></div>{offer}<div class=b><h1>{article[0]}</h1>"
            f"<div class=d>{body}<p>Thanks for reading.</div><div class=e>Sunny, {page_index}°</div>"
            f"</div><div class=f>{'The small print goes on and on. ' * 60}</div>"
        )
        site.append((page, article))
    return site


def test_wrapper_extracts_article_without_semantic_markup(spark, either_join):
    pages, articles = zip(*make_non_semantic_site(24))
    urls = [f"https://user@{'ab'[n % 3 == 0]}.Example:80/{n}" for n in range(24)]
    actual = html_extraction.extract_main_text(
        make_pages(spark, urls, pages).repartition(5)
    )
    assert collect_sorted_rows(actual, "n", "text") == list(
        enumerate(map("\n\n".join, articles))
    )
    assert blocks(pages[0]) != articles[0]


LAYOUTS = {
    "in a form": "<form><div><h1>{title}</h1>{body}</div></form>",
    "in a frame": "<div class=sidebar-left><h1>{title}</h1>{body}<aside>{other}</aside></div>",
    "misleading class": '<article class="post comments-open"><h1>{title}</h1>{body}</article>',
    "header of a post": "<div><div class=post-header><h1>{title}</div><div>{body}</div></div>",
    "header of main": "<main><header><h1>{title}</h1></header><div>{body}</div></main>",
    "marked body": "<div><h1>{title}</h1><div itemprop=articleBody>{body}</div></div>",
    "lesser headline": "<div class=post><h2>{title}</h2><div>{body}</div></div>",
    "teaser": "<article><h1>{title}</h1>{body}</article><div><article>{other}</article></div>",
    "titled advert": "<div class=ad><h1>{other}</h1>Buy</div><div><h1>{title}</h1>{body}</div>",
    "long comments": "<div><h1>{title}</h1>{body}</div><div id=comments>{body}{body}{body}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_headline_and_body_from_common_layouts(layout):
    rng, pages = random.Random(0), []
    for page_index in range(6):
        title, paragraphs = f"Title {page_index}", [
            random_prose(rng, 40) for _ in range(2 + page_index % 3)
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        content = layout.format(title=title, body=body, other=random_prose(rng, 5))
        pages.append(
            f"<header><h1>Site</h1></header>{content}<div class=z>Small print</div>"
        )
    assert blocks(*reversed(pages)) == [title, *paragraphs]


def test_duplicate_pages_are_not_treated_as_template():
    for page in ("<article><h1>A</h1><p>b</article>", "<div><h1>A</h1><p>b</div>"):
        assert blocks(*[page] * 9) == ["A", "b"]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_block_shared_by_few_pages_is_not_treated_as_template(tag):
    pages = [
        f"<{tag}><h1>T{n}</h1><p>Body {n}</p>{'<pre>code</pre>' * (n < 5)}"
        for n in range(20)
    ]
    assert blocks(*pages) == ["T0", "Body 0", "code"]


def test_duplicate_pages_count_once_among_other_articles(spark):
    duplicate_page = "<article><h1>A</h1><p>b</p><ul><li>c</ul></article>"
    pages = [duplicate_page] * 9 + ["<article><h1>D</h1><p>e</p></article>"]
    urls = [f"http://a.test/{n}" for n in range(10)]
    actual = html_extraction.extract_main_text(
        make_pages(spark, urls, pages).repartition(3)
    )
    assert collect_sorted_rows(actual, "n", "text") == list(
        enumerate(["A\n\nb\n\nc"] * 9 + ["D\n\ne"])
    )


@given(TAG_SOUPS, TAG_SOUPS, TAG_SOUPS)
@settings(deadline=None, database=None, max_examples=300)
def test_alignment_preserves_all_article_blocks_in_order(soup, second_soup, third_soup):
    page, *other_pages = (
        f"<article>{markup}" for markup in (soup, second_soup, third_soup)
    )
    assert blocks(page, *other_pages) == [
        token.text for token in tokenize(page) if type(token) is TextToken
    ]


def test_pruning_bounds_wrapper_size_for_dissimilar_pages():
    names = ("".join(random.Random(n).choices("abcdefgh", k=9)) for n in range(900))
    wrapper = infer_wrapper(
        *(f"<h1>A</h1><div class={name}>{name}</div>" for name in names)
    )
    wrappers.prune_wrapper(wrapper, 50)
    assert len(list(wrapper.walk())) == 50 and str(wrapper).startswith(
        "<h1>#fixed</h1>"
    )


def test_pruned_large_template_still_detects_nested_boilerplate():
    names = ["".join(random.Random(n).choices("bcfghk", k=9)) for n in range(500)]
    menu = "".join(f"<div class={name}>{name}</div>" for name in names)
    pages = [
        f"<nav>{menu}</nav><div><div><h1>T{n}</h1><p>Body {n}</p><div class=z>Small print</div>"
        for n in range(6)
    ]
    wrapper = infer_wrapper(*pages)
    wrappers.prune_wrapper(wrapper)
    assert extract_main_blocks(
        wrappers.build_page_wrapper(tokenize(pages[0]), True), wrapper
    ) == ["T0", "Body 0"]


def test_handles_edge_case_rows(spark):
    cases = [
        ("http://a.test", None, ""),
        ("http://a.test", "", ""),
        ("http://a.test", "<nav>only a menu</nav>", ""),
        (None, "bare text", "bare text"),
        ("no host", "<p>cut off <a href='", "cut off"),
        ("http://b.test", "<div>" * 50_000 + "deep<nav>menu", "deep"),
        ("http://b.test", "<p>x &#" + "9" * 9000 + ";" + "<a " * 50_000, "x �"),
        ("http://c.test", "<h2>a</h2><p>b" * 40_000, "\n\n".join("ab" * 40_000)),
    ] * 2
    urls, pages, expected = zip(*cases)
    df = with_colliding_columns(make_pages(spark, urls, pages)).withColumnRenamed(
        "id", "text"
    )
    actual = html_extraction.extract_main_text(df)
    assert collect_sorted_rows(actual, "n", "text", "host") == [
        (n, t, "extra") for n, t in enumerate(expected)
    ]
    assert html_extraction.extract_main_text(make_pages(spark, [], [])).collect() == []


def test_extracted_crawl_text_matches_article_content(spark, archives):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_corpus_table(archives["large"], "pages")
    ):
        segments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n\n".join(
            filter(
                None, (" ".join(html.unescape(segment).split()) for segment in segments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(html_extraction.page_texts(spark, archives["large"]))
        == expected
    )
