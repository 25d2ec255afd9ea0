"""Test wrapper inference and main text extraction on synthetic pages."""

import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import prose
from tests.support import records, rows
from tourledger.llm.extraction import extract_main_text, infer_wrappers
from tourledger.llm.markup import END, StartTag, Text, tokens
from tourledger.llm.queries import page_main_texts
from tourledger.llm.wrappers import GROUP, TEXT, infer_wrapper
from tourledger.operators.frames import create_literal_df


def make_pages(spark, pages):
    return create_literal_df(spark, pages, "page_id bigint, url string, html string")


def reference_match_ends(term, stream, starts):
    """Return all positions where a match of ``term`` can end, using standard regex semantics."""

    def match_once(positions):
        if term.tag == TEXT:
            return {pos + 1 for pos in positions if isinstance(stream.get(pos), Text)}
        if term.tag != GROUP:
            positions = {
                pos + 1
                for pos in positions
                if stream.get(pos) == StartTag(term.tag, term.names)
            }
        for child in term.children:
            positions = reference_match_ends(child, stream, positions)
        if term.tag != GROUP:
            positions = {pos + 1 for pos in positions if stream.get(pos, "") is END}
        return positions

    ends = frontier = match_once(starts) if starts else set()
    while term.repeated and (frontier := match_once(frontier) - ends):
        ends = ends | frontier
    return ends | starts if term.optional else ends


@pytest.mark.parametrize(
    ("pages", "wrapper"),
    [
        (
            ["<h1>a</h1><h2>x</h2>", "<h1>b</h1><h2>x</h2>"],
            "<h1>{text}</h1><h2>'x'</h2>",
        ),
        (
            ["<h1>a</h1><p>x", "<h1>a</h1><h2>b</h2><p>x"],
            "<h1>'a'</h1>(<h2>'b'</h2>)?<p>'x'</p>",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>{text}</div>)+"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>c<dt>a<dd>d<dt>a<dd>e", "<dt>a<dd>f"],
            "(<dt>'a'</dt><dd>{text}</dd>)+",
        ),
    ],
)
def test_mismatches_become_slots_optionals_and_repetitions(pages, wrapper):
    assert str(infer_wrapper(map(tokens, pages))) == wrapper


def test_wrapper_inferred_from_malformed_html_matches_every_page():
    rng = random.Random(0)
    fragments = "<div> </div> <div class=a> <p> </p> <ul> <li> </ul> <h2> </h2> <td> <hr> x y".split(
        " <"
    )
    fragments = [
        *(f"<{fragment.lstrip('<')}" for fragment in fragments),
        "text",
        "more",
    ]
    for _ in range(300):
        streams = [
            list(tokens("".join(rng.choices(fragments, k=rng.randint(0, 25)))))
            for _ in range(6)
        ]
        wrapper = infer_wrapper(streams)
        assert all(
            len(stream) in reference_match_ends(wrapper, dict(enumerate(stream)), {0})
            for stream in streams
        )


def test_template_extracts_article_without_semantic_markup(spark):
    pages, expected = [], []
    for page_id in range(12):
        blocks = [
            prose(page_id * 10 + i, 3 if page_id == 5 else 40)
            for i in range(2 + page_id % 3)
        ]
        blocks.append("Every article ends like this.")
        ad_html = f"<table><tr><td>{prose(-page_id, 6)}</td></tr></table>" * (
            page_id % 2
        )
        comments_html = "".join(
            f"<div><h4>u{i}</h4><p>{prose(i - 99, 9)}</div>" for i in range(page_id)
        )
        page = (
            f"<div><ul><li><a href=/>Top</a><li><a href=/{page_id}>{prose(page_id, 2)}</a></ul></div>"
            f"<div class=k1><p>{prose(1000, 400)}</div>{ad_html}"
            f"<div class=q><h2>{blocks[0]}</h2><p>{'<p>'.join(blocks[1:])}<p id=t>Pass it on</div>"
            f"<div class=z>{comments_html}</div><div>All rights reserved</div>"
        )
        pages.append((page_id, f"https://Site.example/{page_id}", page))
        expected.append((page_id, "\n\n".join(blocks)))
    assert (
        rows(extract_main_text(make_pages(spark, pages)), "page_id", "text") == expected
    )
    assert rows(infer_wrappers(make_pages(spark, pages)), "host", "pages") == [
        ("site.example", 12)
    ]


def test_handles_single_pages_with_boilerplate_and_malformed_html(spark):
    cases = {
        "<header><h1>Site</h1></header><main><article><header><h1>T</h1><p>by me</header>"
        "<p>a &amp;lt; <b>b</b>c\n&#233;<br>d<div class='ad-slot'>buy</div><ul><li>e<li>f</ul>"
        "<form><p>mail</form><section id=comments><article>no</article></section></article>"
        "<aside>no</aside></main><footer>no": "T\n\na &lt; bc é d\n\ne\n\nf",
        "<title>no</title><script>'</p>'</script>"
        "<P title='>'>a < b<!-- <p>no --></P><style>x": "a < b",
        "<form><div class=with-sidebar><h1>T</h1>"
        "<p>text<div hidden>no</div></div></form>": "T\n\ntext",
        "<div>" * 5000 + f"deep &#{'9' * 5000};": "deep �",
        "plain text": "plain text",
        "<nav>only a menu</nav><p": "",
    }
    pages = [(i, f"http://host{i}.example", page) for i, page in enumerate(cases)]
    actual = rows(extract_main_text(make_pages(spark, pages)), "page_id", "text")
    assert actual == list(enumerate(cases.values()))


def test_extracts_exact_article_text_from_sample(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = rows(spark.read.parquet(f"{sample}/pages.parquet"))
    expected = [
        (page_id, url, text := extract_article(page), len(text))
        for page_id, url, page in pages
    ]
    assert rows(page_main_texts(spark, sample)) == expected


def test_handles_edge_case_rows_duplicates_and_host_split_across_groups(spark):
    blocks = [prose(seed, 5) for seed in range(20_000)]
    pages = [
        (1, None, None),
        (2, "::", ""),
        (None, None, f"<article><p>{'<p>'.join(blocks)}"),
    ]
    pages += [(3, "http://copies.example", "<h1>a</h1><p>the same text")] * 8
    pages += [(n, "http://large.example", f"<nav>x</nav><p>{n}") for n in range(10, 70)]
    pages_df = make_pages(spark, pages).withColumns(
        {name: lit(0) for name in ("host", "lane", "text")}
    )
    assert rows(extract_main_text(pages_df, group_pages=6), "page_id", "text") == [
        (None, "\n\n".join(blocks)),
        (1, ""),
        (2, ""),
        *[(3, "a\n\nthe same text")] * 8,
        *((n, str(n)) for n in range(10, 70)),
    ]
    assert not records(extract_main_text(make_pages(spark, [])))


def test_block_shared_only_by_duplicate_articles_is_not_boilerplate(spark):
    pages, expected = [], []
    for page_id in range(16):
        is_duplicate = page_id < 8
        blocks = [f"Title {page_id}", prose(0 if is_duplicate else page_id, 60)]
        quote = ["Words that this article quotes."] * is_duplicate
        page = (
            f"<article><h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
            f"{''.join(f'<blockquote>{text}</blockquote>' for text in quote)}"
            "<div class=k>Tell a friend</div></article>"
        )
        pages.append((page_id, f"https://site.example/{page_id}", page))
        expected.append((page_id, "\n\n".join(blocks + quote)))
    assert (
        rows(extract_main_text(make_pages(spark, pages)), "page_id", "text") == expected
    )
