"""Tests for HTML text extraction. All sites, pages and comments are synthetic."""

import html
import random
import re

import pytest

from clickloom.llm import queries
from clickloom.llm.pages import BoilerplateRules, extract_main_text
from clickloom.session import create_small_dataframe
from tests.llm.support import LONG_TEXT, random_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted, sql_to_pandas

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>a = "</p>";</script></head><body>
        <header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        <span>by someone</span></header><p>{first}<div class="inline-ad">{advert}</div><p>{second}
        </p><section id="comments"><article><p>{comment}</p></article></section></article></main>
        <aside><article><p>{teaser}</p></article></aside><footer>{legal}</footer></body></html>""",
    "named": """<form><div class="page with-sidebar"><div id="topMenu">{menu}</div><div>
        <h1>{title}</h1><p>{first}</p><form>Your mail <input></form><p>{second}</p></div>
        <div class="comment-list"><p>{comment}</p></div><div class="sidebar">{teaser}</div>
        <div class="cookie_notice">{legal}</div></div></form>""",
    "teasers": """<main><div><h1>{title}</h1><p>{first}</p><ul><li>{second}</ul></div></main>
        <article><p>{teaser}</p></article><aside><article>{comment}</article></aside>""",
    "classless": """<title>{title} | Site</title><div><p>{teaser}</p></div><div><h2>{title}</h2>
        <p>{first}</p><p>{second}</p><div><p>{comment}</p><p>{comment}</p><p>{comment}</p>
        <p>{comment}</p></div></div><div><p>{advert}</p></div>""",
    "nameless": """<div class="k1">{legal}</div><div class="k2">{menu}</div><div class="k3">
        <div class="k4">{title}</div><div class="k5">{first}</div><div class="k6">{advert}</div>
        <div class="k7">Read on</div><div class="k5">{second}</div><p>{legal} again</p></div>
        <div class="k8"><div>{comment}</div></div>""",
    "tables": """<table><tr><td>{menu}<td><h1>{title}</h1><p>{first}<p>{second}<td>{advert}
        <tr><td>{legal}</table>""",
    "bare": """<p>{legal}</p><h1>{title}</h1><p>{first}</p><p>{second}</p><p>{legal} again</p>""",
}


def make_site_pages(layout: str, n_pages: int = 12) -> tuple[list[tuple], list[tuple]]:
    """Generate pages for a single host, along with the expected extracted text for each."""
    pages, expected = [], []
    for page_id in range(n_pages):
        word_counts = {
            "title": 5,
            "first": 40,
            "second": 30,
            "comment": 25,
            "teaser": 20,
        }
        content = {
            name: random_text(page_id * 100 + size, size)
            for name, size in word_counts.items()
        }
        boilerplate = {
            "menu": "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(5)),
            "legal": random_text(0.5, 60),
            "advert": random_text(page_id % 4 + 0.25, 12),
        }
        url = f"https://{layout}.example/{page_id}"
        pages.append((page_id, url, LAYOUTS[layout].format(**content, **boilerplate)))
        expected.append((url, "{title} {first} {second}".format(**content)))
    return pages, expected


def extract_text_rows(spark, pages, *columns, rules=BoilerplateRules()) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, PAGES_SCHEMA)
    )
    return collect_sorted(extract_main_text(pages_df, rules), *columns)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, layout):
    pages, expected = make_site_pages(layout)
    assert extract_text_rows(spark, pages, "url", "text") == sorted(expected)


@pytest.mark.parametrize(
    "layout", ["semantic", "named", "teasers", "classless", "tables"]
)
def test_single_page_host_is_extracted_from_markup_alone(spark, layout):
    pages, expected = make_site_pages(layout, 1)
    assert extract_text_rows(spark, pages, "url", "text") == expected


def test_sharding_large_host_preserves_extracted_text(spark, as_if_large):
    pages, expected = make_site_pages("bare", 300)
    actual = extract_text_rows(
        spark,
        pages,
        "url",
        "text",
        "n_repeated",
        rules=BoilerplateRules(shard_pages=40),
    )
    assert actual == sorted((*row, 2) for row in expected)


def test_removes_infrequent_boilerplate_on_large_host(spark):
    pages, expected = make_site_pages("nameless", 300)
    # Keep each of the four ads on only two pages.
    pages[8:] = [
        (n, url, re.sub('<div class="k6">.*?</div>', "", p)) for n, url, p in pages[8:]
    ]
    actual = extract_text_rows(
        spark, pages, "url", "text", rules=BoilerplateRules(shard_pages=40)
    )
    assert actual == extract_text_rows(spark, pages, "url", "text") == sorted(expected)


def test_result_is_independent_of_shard_size(spark, as_if_large):
    pages = [page for layout in LAYOUTS for page in make_site_pages(layout)[0]]
    _, url, duplicate_html = make_site_pages("nameless")[0][0]
    pages += [
        (page_id, url, f"{duplicate_html}<!-- {page_id} -->") for page_id in range(60)
    ]
    pages += [
        (page_id, f"//mirror{page_id // 10}.example", duplicate_html)
        for page_id in range(11)
    ]
    edge_cases = [
        None,
        "",
        "twice",
        "twice",
        "<p>é\u2028漢 😀\x00</p>",
        "<div>" * 5000 + "deep",
    ]
    pages += [(None, None, page) for page in edge_cases] + [
        (1, "//blank.example", "")
    ] * 6
    assert extract_text_rows(
        spark, pages, rules=BoilerplateRules(shard_pages=4)
    ) == extract_text_rows(spark, pages)


def test_parsed_pages_of_large_host_are_not_shuffled(spark, as_if_large):
    pages, expected = make_site_pages("semantic")
    result_df = extract_main_text(
        create_small_dataframe(spark, pages, PAGES_SCHEMA),
        BoilerplateRules(shard_pages=4),
    )
    (scan,) = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if re.search("Scan.*outline#", line)
    ]
    assert "Bucketed: true" in scan
    assert set(collect_sorted(result_df, "url", "text")) == set(expected)
    assert not spark.catalog.listTables(pattern="clickloom_*")


def test_repeated_blocks_are_counted_per_host(spark):
    pages = [
        (page_id, f"//host{page_id}.example/", page)
        for page_id, _, page in make_site_pages("bare")[0]
    ]
    assert extract_text_rows(spark, pages, "n_repeated") == [(0,)] * 12


@pytest.mark.parametrize("layout", ["semantic", "nameless"])
def test_duplicate_article_is_not_treated_as_boilerplate(spark, layout):
    pages, expected = make_site_pages(layout)
    _, url, page = pages[0]
    pages += [(page_id, url, page) for page_id in range(20, 90)]
    pages.append((99, url, page + "<footer>seen 2 times</footer>"))
    assert set(extract_text_rows(spark, pages, "url", "text")) == set(expected)


def test_extraction_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><article></article>": "",
        "plain\n text": "plain text",
        "<p>a &amp; b&#233; &lt;i&gt;<br>c<b>d</b> 1 < 2<!-- no --></p>": "a & bé <i> cd 1 < 2",
        "<p>seen<span hidden>not</span><![odd[ x ]]></div></p></p><a href='cut": "seen",
        "a &#" + "9" * 5000 + "; b": "a \ufffd b",
        "<div>" * 5000 + "deep": "deep",
        f"<article><p>{LONG_TEXT}</article>": LONG_TEXT,
    }
    pages = [
        (page_id, f"http://{page_id}.example", page)
        for page_id, page in enumerate(cases)
    ]
    actual = extract_text_rows(
        spark, [(None, None, "twice")] * 2 + pages, "page_id", "text"
    )
    assert actual == [(None, "twice")] * 2 + list(enumerate(cases.values()))
    assert extract_text_rows(spark, []) == []


def test_malformed_html_yields_only_words_from_input(spark):
    rng = random.Random(9)
    tags = "a b p h1 li td div main article header nav form title script svg".split()
    tag_templates = [
        "<{}>",
        "</{}>",
        "<{}/>",
        '<{} class="ad" href hidden>',
        "<{} id=menu>",
        "<{} href=x>",
    ]
    pages = []
    for page_id in range(3000):
        parts = [
            rng.choice(tag_templates).format(rng.choice(tags))
            for _ in range(rng.randrange(25))
        ]
        markup = "".join(
            part + rng.choice(["", " one ", " two " * 9]) for part in parts
        )
        pages.append((page_id, f"//host{page_id % 40}", markup))
    words = {
        word
        for (text,) in extract_text_rows(spark, pages, "text")
        for word in text.split()
    }
    assert words == {"one", "two"}


def test_html_extraction_job_returns_article_text_for_each_page(spark, medium_tables):
    expected = []
    for page in sql_to_pandas(
        medium_tables, "FROM pages ORDER BY page_id"
    ).itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    result_df = queries.html_extraction(spark, medium_tables)
    assert collect_sorted(result_df, "page_id", "url", "text", "n_chars") == expected
