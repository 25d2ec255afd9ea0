"""Extract the main text of web pages using per-host wrapper induction.

A wrapper separates a page's template from the slots where text varies. The article is the region
whose slots hold the most variable prose across all pages, so a short article is found even next to
a long sidebar. Boilerplate is removed first, based on element names such as ``nav`` or ``comments``.

Pages are shuffled once, by host. Large hosts are salted into bounded groups that each infer a
wrapper from all their pages, so every page is matched and no task holds an entire site.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tourledger.llm.corpus import sanitize_text
from tourledger.llm.markup import tokens
from tourledger.llm.wrappers import GROUP, TEXT, Term, Value, infer_wrapper

# Only hosts with more than 1/N of all pages are salted, which caps the broadcast table at N rows.
_MAX_LARGE_HOSTS = 100_000
_MAX_GROUP_CHARACTERS = 8_000_000
# A slot is template text if it is constant across at least this many distinct articles.
_MIN_TEMPLATE_PAGES = 5

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright discussion "
    "foot footer gdpr header hidden masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond responses share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 th dt".split())
_PROSE_TAGS = (
    frozenset({TEXT, GROUP, *"blockquote dl figure ol p pre ul".split()}) | _HEADINGS
)


def extract_main_text(pages_df: DataFrame, group_pages: int = 200) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the article ``text`` extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null pages and pages without an article yield an empty string. Pages
    whose URL is null or has no host are treated as one site, and duplicate rows are preserved.
    """
    schema = StructType([pages_df.schema["page_id"]]).toNullable().add("url", "string")
    return _map_page_groups(
        pages_df, group_pages, _extract_group_texts, schema.add("text", "string")
    )


def infer_wrappers(pages_df: DataFrame, group_pages: int = 200) -> DataFrame:
    """Return each group's ``host``, ``pages`` count and serialized ``wrapper`` for inspection."""
    schema = StructType.fromDDL("host string, pages int, wrapper string")
    return _map_page_groups(pages_df, group_pages, _serialize_wrapper, schema)


def _map_page_groups(
    pages_df: DataFrame, group_pages: int, result: Callable, schema: StructType
) -> DataFrame:
    host = regexp_extract(
        lower(sanitize_text("url")), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    with_host_df = pages_df.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )
    host_counts_df = with_host_df.groupBy("host").count()
    large_hosts_df = host_counts_df.where(
        col("count") > max(group_pages, pages_df.count() / _MAX_LARGE_HOSTS)
    )
    num_salts = coalesce(ceil(col("count") / group_pages), lit(1))
    page_hash = xxhash64("page_id", "url", "html")
    salted_df = with_host_df.join(broadcast(large_hosts_df), "host", "left").withColumn(
        "lane", pmod(page_hash, num_salts)
    )
    partition_cols = ["host", "lane"]
    partitioned_df = (
        salted_df.drop("count")
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, page_hash)
    )
    return partitioned_df.mapInArrow(
        partial(_process_partition, result, to_arrow_schema(schema), group_pages),
        schema,
    )


def _process_partition(
    result: Callable,
    schema: pa.Schema,
    group_pages: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in _iter_page_groups(batches, 2 * group_pages):
        wrapper = infer_wrapper(tokens(page.pop("html")) for page in group)
        yield pa.RecordBatch.from_pylist(result(wrapper, group), schema)


def _iter_page_groups(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[list[dict]]:
    """Yield pages grouped by host and salt, splitting groups at the page or character limit."""
    chunks = (
        batch.slice(offset, 32)
        for batch in batches
        for offset in range(0, len(batch), 32)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for _, bucket_pages in groupby(rows, itemgetter("host", "lane")):
        group, num_chars = [], 0
        for page in bucket_pages:
            if len(group) >= max_pages or num_chars >= _MAX_GROUP_CHARACTERS:
                yield group
                group, num_chars = [], 0
            group.append(page)
            num_chars += len(page["html"])
        yield group


def _serialize_wrapper(wrapper: Term, group: list[dict]) -> list[dict]:
    return [{"host": group[0]["host"], "pages": len(group), "wrapper": str(wrapper)}]


@dataclass
class _Region:
    """A wrapper term with statistics for its subtree, aggregated across all pages."""

    term: Term
    parts: list["_Region"]
    pages: set[int]
    tags: set[str]
    characters: int
    linked: int
    prose: float
    is_constant: bool = False

    @property
    def appeal(self) -> float:
        """Content score: variable prose per page, boosted for titled text, reduced for listings."""
        is_titled = "h1" in self.tags and not self.tags.isdisjoint({"p", "article"})
        is_listing = any(
            part.term.repeated and part.term.tag == "div" for part in self.parts
        )
        return (
            self.prose
            / len(self.pages)
            * (8 if is_titled else 0.3 if is_listing else 1)
        )


def _extract_group_texts(wrapper: Term, group: list[dict]) -> list[dict]:
    root = _build_region(wrapper)
    content = _remove_boilerplate(root, root.prose, in_article=False)
    pages_by_region: dict[int, tuple[_Region, set[int]]] = {}
    for page in content.pages:
        for region in _find_article_regions(content, page):
            pages_by_region.setdefault(id(region), (region, set()))[1].add(page)
    blocks_by_page: list[list[tuple[Value, bool]]] = [[] for _ in group]
    for region, pages in pages_by_region.values():
        for value, is_constant in _iter_text_blocks(
            region, region.term.tag == "article"
        ):
            if value.page in pages:
                blocks_by_page[value.page].append((value, is_constant))
    texts = map(
        partial(_join_article_blocks, _find_template_texts(blocks_by_page)),
        blocks_by_page,
    )
    return [{**page, "text": text} for page, text in zip(group, texts, strict=True)]


def _build_region(term: Term) -> _Region:
    if term.tag != TEXT:
        return _merge_regions(term, [_build_region(child) for child in term.children])
    pages = {value.page for value in term.values}
    page_counts = Counter(
        text for text, _ in {(value.text, value.page) for value in term.values}
    )
    return _Region(
        term,
        parts=[],
        pages=pages,
        tags={TEXT},
        characters=sum(len(value.text) for value in term.values),
        linked=sum(value.linked for value in term.values),
        prose=sum(
            (len(v.text) - v.linked) / page_counts[v.text] ** 2 for v in term.values
        ),
        is_constant=min(page_counts.values()) >= max(len(pages), _MIN_TEMPLATE_PAGES),
    )


def _merge_regions(term: Term, parts: list[_Region]) -> _Region:
    parts = [part for part in parts if part.pages]
    return _Region(
        term,
        parts,
        pages=set().union(*(part.pages for part in parts)),
        tags={term.tag}.union(*(part.tags for part in parts)),
        characters=sum(part.characters for part in parts),
        linked=sum(part.linked for part in parts),
        prose=sum(part.prose for part in parts),
    )


def _remove_boilerplate(
    region: _Region, total_prose: float, in_article: bool
) -> _Region:
    term = region.term
    if term.tag == TEXT:
        return region
    # Some sites wrap the entire page in a form or in an element with a name like "with-sidebar".
    contains_article = "main" in region.tags or (
        "h1" in region.tags
        and ("article" in region.tags or 2 * region.prose > total_prose)
    )
    is_likely_boilerplate = term.tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(
        term.names
    )
    if term.tag in _BOILERPLATE_TAGS or is_likely_boilerplate and not contains_article:
        is_article_header = in_article and "header" in (term.tag, *term.names)
        return _merge_regions(
            term, list(_find_titles(region)) if is_article_header else []
        )
    in_article |= term.tag in _ARTICLE_TAGS
    return _merge_regions(
        term,
        [_remove_boilerplate(part, total_prose, in_article) for part in region.parts],
    )


def _find_titles(region: _Region) -> Iterator[_Region]:
    if region.term.tag == "h1":
        yield region
    else:
        for part in region.parts:
            yield from _find_titles(part)


def _find_article_regions(region: _Region, page: int) -> list[_Region]:
    """Find a page's title and body regions by descending into its highest-scoring subregions."""
    parts = [part for part in region.parts if page in part.pages]
    if region.term.tag == "article" or not parts:
        return [region]
    article_parts = [part for part in parts if not _ARTICLE_TAGS.isdisjoint(part.tags)]
    best = max(article_parts or parts, key=lambda part: part.appeal)
    prose_siblings = [
        part for part in parts if part is not best and 2 * part.prose > part.characters
    ]
    if not article_parts:
        is_body = best.term.repeated or best.term.tag in _PROSE_TAGS
        has_sibling_prose = "h1" not in best.tags and any(
            part.term.tag in _PROSE_TAGS for part in prose_siblings
        )
        if is_body or has_sibling_prose:
            return [region]
    titles = (
        []
        if "h1" in best.tags
        else [title for part in prose_siblings for title in _find_titles(part)]
    )
    return titles + _find_article_regions(best, page)


def _iter_text_blocks(
    region: _Region, in_article_tag: bool, is_heading: bool = False
) -> Iterator[tuple[Value, bool]]:
    """Yield ``(value, is_constant)`` per text block, skipping link lists outside ``<article>``."""
    for value in region.term.values:
        yield value, region.is_constant and not is_heading
    is_block = region.term.tag in ("p", "li", *_HEADINGS)
    for part in region.parts:
        is_menu = (
            part.term.tag not in ("p", *_HEADINGS)
            and part.linked > 0.7 * part.characters
        )
        if in_article_tag or is_block or not is_menu:
            yield from _iter_text_blocks(
                part, in_article_tag, region.term.tag in _HEADINGS
            )


def _find_template_texts(blocks_by_page: list[list[tuple[Value, bool]]]) -> set[str]:
    """Return the constant texts shared by at least ``_MIN_TEMPLATE_PAGES`` distinct articles.

    Pages with the same longest variable block count as one article.
    """
    articles_by_text = defaultdict(set)
    for blocks in blocks_by_page:
        variable_texts = (
            value.text for value, is_constant in blocks if not is_constant
        )
        article_key = max(variable_texts, key=len, default="")
        for value, is_constant in blocks:
            if is_constant:
                articles_by_text[value.text].add(article_key)
    return {
        text
        for text, articles in articles_by_text.items()
        if len(articles) >= _MIN_TEMPLATE_PAGES
    }


def _join_article_blocks(template: set[str], blocks: list[tuple[Value, bool]]) -> str:
    """Join a page's blocks in order, dropping template text.

    If too little text would remain, treat the pages as duplicates of one article and keep it all.
    """
    sorted_blocks = sorted(blocks)
    all_texts = [value.text for value, _ in sorted_blocks]
    content_texts = [
        v.text
        for v, is_constant in sorted_blocks
        if not (is_constant and v.text in template)
    ]
    is_duplicate = sum(map(len, content_texts)) < 0.4 * sum(map(len, all_texts))
    return "\n\n".join(all_texts if is_duplicate else content_texts)
