"""Tests for main-text extraction. All sites and pages are synthetic."""

import html
import re

import pyarrow.parquet as pq

from fleetmeter.llm.extraction import extract_main_text, detect_site_templates
from fleetmeter.llm.jobs import page_texts
from fleetmeter.sources.tables import load_records
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import assert_same_rows, collect_rows

COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def extract_texts(spark, pages):
    pages_df = load_records(
        spark, [(n, *page) for n, page in enumerate(pages)], COLUMNS
    )
    return [
        text
        for _, text in collect_rows(
            extract_main_text(with_colliding_columns(pages_df)), "page_id", "text"
        )
    ]


def make_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to identify the article."""
    body = "".join(f"<div>{text}</div>" for text in paragraphs)
    return f"<div><div>Welcome to <b>our site</b></div>{body}<div><p>Read on<p>Imprint</div></div>"


def test_removes_repeated_boilerplate_per_host(spark):
    articles = [
        [generate_text(n, 30), f"<b>Note:</b> {generate_text(-n, 9)}"]
        for n in range(1, 9)
    ]
    pages = [
        (f"https://user@Big.example:8{n}/{n}", make_non_semantic_page(*a))
        for n, a in enumerate(articles)
    ]
    pages += [
        ("http://small.example/", make_non_semantic_page("alone")),
        *[(None, make_non_semantic_page(n)) for n in "abcd"],
    ]
    expected = [re.sub("</?b>", "", "\n".join(article)) for article in articles]
    expected += [
        f"Welcome to our site\n{text}\nRead on\nImprint" for text in ["alone", *"abcd"]
    ]
    assert extract_texts(spark, pages) == expected


def test_preserves_duplicate_articles_and_common_quotes(spark):
    articles = [
        [generate_text(n, 30), "a popular quote" if n < 4 else generate_text(-n, 5)]
        for n in range(12)
    ]
    articles += [articles[5]] * 40
    pages = [
        ("http://site.example/", make_non_semantic_page(*article))
        for article in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]


def test_reuses_templates_from_previous_crawl(spark):
    def make_crawl(*texts):
        return load_records(
            spark,
            [(1, "site.example/a", make_non_semantic_page(t)) for t in texts],
            COLUMNS,
        )

    templates = detect_site_templates(make_crawl("one", "two", "three"))
    assert collect_rows(extract_main_text(make_crawl("new"), templates), "text") == [
        ("new",)
    ]


def test_detects_non_repeating_boilerplate_from_markup(spark):
    article_html = "<h1>Title</h1><p>First &amp; <a href=x>linked</a>\n  words."
    article_html += "<div class='ad-slot'>Buy</div><p>Second long part"
    layouts = [
        "<header><h1>Site</h1></header><nav>Menu</nav><main><article>{}</article>"
        "<article>Teaser</article></main><footer>End",
        "<body class='has-sidebar'><form><div id=cookieBar>Cookies</div>"
        "<div class='post with-comments'>{}</div></form>",
        "<div><a href=/>Home</a> | <a href=/a>About us</a></div><div>{}</div>"
        "<div><div><p>Nice!</div><div><p>No.</div></div>",
        "<table><tr><td><a href=/>Home</a><td>{}<tr><td>Imprint</table>"
        "<script>x='<p>no</p>'</script>",
        "<article>{}<section id=comments><article>"
        "A very long reader comment that outweighs the whole story, by far"
        "</article></section><p hidden>x</article>",
        "<div class=top><h1><a href=/>Site</a></h1></div><div>{}</div>"
        "<div><span>Sale today</span></div>",
    ]
    pages = [
        (f"http://{n}.example", layout.format(article_html))
        for n, layout in enumerate(layouts)
    ]
    assert extract_texts(spark, pages) == [
        "Title\nFirst & linked words.\nSecond long part"
    ] * len(layouts)


def test_handles_edge_case_pages(spark):
    long_text = generate_text(0, 100_000)
    cases = {
        None: "",
        "": "",
        "<!-- only --><style>p{}</style>": "",
        "bare &lt;text&gt; &#x65e5;&copy": "bare <text> 日©",
        "</div></p><![weird]><ul><li>one<li>two<br>lines</ul>": "one\ntwo\nlines",
        "<div class=post-header><h1>T</h1></div><p title='a>b'>body text<p a=": "T\nbody text",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    records = [(None, url, page) for page in cases for url in ("::", "::", "")]
    actual = collect_rows(extract_main_text(load_records(spark, records, COLUMNS)))
    assert_same_rows(actual, [(None, url, cases[page]) for _, url, page in records])
    assert extract_texts(spark, []) == []


def test_page_texts_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_rows(page_texts(spark, medium_dir)) == expected
