"""Extract the main text of web pages by removing each site's template.

Every subtree of every page is hashed, the hashes are counted per host, and subtrees that recur
across many pages of a host are removed. Frequency counts miss boilerplate that varies between
pages, such as ads and reader comments, and do not work for hosts with only one or two pages, so
the article is then selected from the remaining content using markup heuristics.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lower,
    posexplode,
    regexp_extract,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from fleetmeter.llm.batches import to_valid_utf8, iter_slices
from fleetmeter.llm.page_tree import Element, PageTree
from fleetmeter.operators.skew import is_broadcastable, measured
from fleetmeter.sources.workspace import materialize_and_release

_SLICE_BYTES = 2 << 20
# Blocks with a link density above this ratio are treated as navigation menus.
_MENU_RATIO = 0.8
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_ratio: float = 0.01,
    article_ratio: float = 0.5,
) -> DataFrame:
    """Return ``host, template``: each host's hash and the hashes of its recurring subtrees.

    A subtree is recurring if it appears at the same position on ``min_pages`` pages plus
    ``min_ratio`` of the host's remaining pages. Articles quote each other, so ``article_ratio``
    applies instead inside the detected article. Duplicates of an article count as one page. These
    thresholds bound a template to ``1 / min_ratio`` times the mean number of subtrees per page,
    regardless of host size.
    """

    @arrow_udf("article bigint, around array<bigint>, within array<bigint>")
    def hash_subtrees_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys_type = pa.list_(pa.int64())
        result_type = pa.struct(
            {"article": pa.int64(), "around": keys_type, "within": keys_type}
        )
        for batch in batches:
            for rows in iter_slices(batch, _SLICE_BYTES):
                yield pa.array(
                    [_hash_subtrees(html) for html in batch[rows].to_pylist()],
                    result_type,
                )

    pages_with_host = pages.select(_host_hash(), to_valid_utf8("html")).filter(
        "host IS NOT NULL"
    )
    hashed = pages_with_host.select("host", hash_subtrees_udf("html").alias("page"))
    deduped = hashed.groupBy("host", "page.article").agg(F.min("page").alias("page"))
    deduped = materialize_and_release(
        deduped.select("host", "page.around", "page.within")
    )

    host_sizes = deduped.groupBy("host").agg(count("*").alias("host_pages"))
    regions = deduped.select(
        "host", posexplode(array("around", "within")).alias("within", "keys")
    )
    counts = regions.select("host", "within", explode("keys").alias("key")).groupBy(
        "host", "key"
    )
    counts = counts.agg(count("*").alias("pages"), F.max("within").alias("within"))
    required_ratio = when(col("within") == 1, article_ratio).otherwise(min_ratio)
    recurring = counts.filter(col("pages") >= min_pages).join(
        measured(host_sizes), "host"
    )
    recurring = recurring.filter(
        col("pages") - min_pages >= required_ratio * (col("host_pages") - min_pages)
    )
    return materialize_and_release(
        recurring.groupBy("host").agg(collect_list("key").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, text`` for each ``(page_id, url, html)`` row.

    The text has one line per block, with character references decoded and whitespace collapsed to
    single spaces. It is empty for null, empty or textless pages. Pages are parsed in full, even if
    very long, deeply nested or malformed. A page without a host has no template. Every input row
    yields one output row, including duplicates and rows with a null id. ``templates`` defaults to
    ``detect_site_templates(pages)``.
    """

    @arrow_udf("string")
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, template_keys in batches:
            for rows in iter_slices(batch, _SLICE_BYTES):
                key_sets = (
                    set(template.values.to_numpy().tolist())
                    for template in template_keys[rows]
                )
                yield pa.array(
                    list(map(_extract_page_text, batch[rows].to_pylist(), key_sets)),
                    pa.string(),
                )

    templates = detect_site_templates(pages) if templates is None else templates
    n_keys = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    # Salt null hosts with join keys that match nothing, to avoid skew if the join shuffles.
    host = coalesce(_host_hash(), xxhash64("page_id", "html")).alias("host")
    joined = pages.select("page_id", "url", host, to_valid_utf8("html")).join(
        templates.hint("broadcast" if is_broadcastable(n_keys) else "merge"),
        "host",
        "left",
    )
    template = coalesce("template", array())
    return joined.select(
        "page_id", "url", extract_text_udf("html", template).alias("text")
    )


def _host_hash() -> Column:
    hostname = lower(regexp_extract("url", _HOST_PATTERN, 1))
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _hash_subtrees(html: str) -> tuple[int, list[int], list[int]]:
    """Return the page's content hash and the subtree hashes outside and inside its article."""
    page = PageTree(html)
    article = _extract_article(page)
    content_sizes = page.sizes()
    outside_keys, inside_keys = set(), set()
    for element in page.elements:
        if element.is_block and element.content:
            overlaps = content_sizes[element] and (
                article.holds(element) or element.holds(article)
            )
            (inside_keys if overlaps else outside_keys).add(element.key)
    content_hash = xxh3_64_intdigest("".join(page.runs).replace("\0", "").encode()) >> 1
    return content_hash, sorted(outside_keys - inside_keys), sorted(inside_keys)


def _extract_page_text(html: str, template: set[int]) -> str:
    page = PageTree(html)
    page.delete(lambda element: element.key in template)
    return page.text(_extract_article(page))


def _extract_article(page: PageTree) -> Element:
    """Remove boilerplate identified by its markup and return the element containing the article."""
    protected = _find_article_ancestors(page, page.sizes())
    page.delete(lambda element: element.is_frame and element not in protected)

    sizes = page.sizes()
    candidates = [
        element for element in page.elements if element.in_article and sizes[element]
    ]
    if articles := [element for element in candidates if element.tag == "article"]:
        return max(articles, key=lambda article: (article in protected, sizes[article]))

    link_sizes = page.sizes(links_only=True)
    menus = {
        e
        for e in link_sizes
        if e.is_block and e.tag != "p" and link_sizes[e] > _MENU_RATIO * sizes[e]
    }
    page.delete((menus - protected).__contains__)
    sizes = page.sizes()
    title = next(
        (e for e in candidates or page.elements if e.tag == "h1" and sizes[e]), None
    )
    if title:
        return _find_content_container(page, title, sizes)
    return max(candidates or [page.root], key=sizes.__getitem__)


def _find_article_ancestors(page: PageTree, sizes: dict[Element, int]) -> set[Element]:
    """Return the elements on the path to the article, which are exempt from boilerplate removal.

    Otherwise a wrapper with a class such as ``has-sidebar``, or a form around the whole page,
    would be removed along with the article inside it.
    """

    def with_ancestors(elements: Iterable[Element]) -> set[Element]:
        visited = set()
        for element in elements:
            while element and element not in visited:
                visited.add(element)
                element = element.parent
        return visited

    def find_by_tag(*tags: str) -> set[Element]:
        return {element for element in page.elements if element.tag in tags}

    # The site name can also be a heading, so headings only protect articles and large elements.
    headings = {heading for heading in find_by_tag("h1") if not heading.is_frame}
    with_heading = with_ancestors(headings)
    articles = find_by_tag("article")
    large = {element for element, size in sizes.items() if 2 * size > sizes[page.root]}
    landmarks = (
        (articles & with_heading or articles & large)
        | with_heading & large
        | find_by_tag("body", "main")
    )
    return with_ancestors(landmarks) | headings


def _find_content_container(
    page: PageTree, title: Element, sizes: dict[Element, int]
) -> Element:
    """Return the smallest element containing the title and the longest run of blocks after it."""
    text_sizes = Counter()
    for element in page.elements[title.after :]:
        if element.is_block:
            # Count a block's direct text toward its parent, excluding text in nested blocks.
            text_sizes[element.parent] += sizes[element]
            if element.parent.is_block:
                text_sizes[element.parent.parent] -= sizes[element]
    article = max(text_sizes, key=text_sizes.get, default=title.parent)
    while not article.holds(title) or article.tag == "section":
        article = article.parent
    return article
