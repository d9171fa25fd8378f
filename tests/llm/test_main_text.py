import html
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, frame
from weirhouse.llm.main_text import extract_main_text, infer_wrappers
from weirhouse.llm.markup import parse_page
from weirhouse.llm.queries import page_main_text
from weirhouse.llm.wrappers import Pattern, align

PAGE_SCHEMA = "url string, html string, expected string"


def infer_wrapper_string(*pages):
    wrapper, *patterns = (parse_page(page)[0] for page in pages)
    for pattern in patterns:
        wrapper.absorb(pattern)
    return str(Pattern.from_json(wrapper.to_json()))


def unmarked_page(seed):
    """Return the URL, HTML and expected text of a synthetic page without semantic markup."""
    title, *paragraphs = prose(seed, 60 + 12 * (seed % 5)).split("\n")
    teaser = f'<div class="x3">{prose(-seed, 8)}</div>' * (seed % 2)
    page_html = (
        f'<div class="m"><a href="/">Home</a> <a href="/{seed}">{prose(seed + 99, 2)}</a></div>'
        f'<div class="t">{prose(0, 400)}</div>{teaser}<div id="c{seed}"><h1>{title}</h1>'
        f"{''.join(f'<p>{text}' for text in paragraphs)}"
        f'<div class="z">Thank you for reading.</div>'
        f'<ul><li><a href="/a">{prose(seed + 50, 4)}</a></ul></div>'
    )
    return f"https://Site.example:80/{seed}", page_html, "\n".join([title, *paragraphs])


def make_unique_class_name(number):
    """Encode a number as an alphabetic class name, since name matching ignores digits."""
    return "tag-" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_mismatches_become_optional_and_repeated_groups():
    assert infer_wrapper_string("<h1>a</h1><p>b", "<p>c<p>d<hr><pre>e</pre>") == (
        "page[h1[#text]? p[#text]+ pre[#text]?]"
    )
    assert infer_wrapper_string(
        "<dl><dt>a<dd>b</dl>", "<dl><dt>a<dd>b<dt>c<dd>d<dt>e<dd>f</dl>"
    ) == ("page[dl[(dt[#text] dd[#text])+]]")


@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_alignment_is_a_longest_common_subsequence(left, right):
    pairs = list(
        align(*(Pattern("page", [*map(Pattern, side)]) for side in (left, right)))
    )
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                max(row[-1], prev_row[j + 1], prev_row[j] + (left_char == right_char))
            )
    assert [
        "".join(node.label for node in side if node)
        for side in zip(*pairs, (None, None))
    ] == [
        left,
        right,
    ]
    assert [a.label == b.label for a, b in pairs if a and b] == [True] * row[-1]


@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <h2> <br> <b> <td> x y".split())
    )
)
def test_each_block_in_malformed_html_maps_to_exactly_one_slot(tokens):
    page, blocks = parse_page("".join(tokens))
    assert "".join(blocks) == "".join(token for token in tokens if len(token) == 1)
    assert sorted(block for slot in page.slots() for block in slot.blocks) == [
        *range(len(blocks))
    ]


def test_wrapper_separates_template_from_article_without_semantic_markup(
    spark, either_size
):
    pages = frame(spark, PAGE_SCHEMA, map(unmarked_page, range(1, 40)))
    assert_rows_equal(
        extract_main_text(pages).select("url", "text"), pages.select("url", "expected")
    )


def test_wrappers_are_independent_of_partitioning(spark):
    pages = frame(spark, PAGE_SCHEMA, map(unmarked_page, range(1, 40)))
    (wrapper_row,) = infer_wrappers(pages.coalesce(1)).collect()
    assert wrapper_row.host == "site.example"
    assert infer_wrappers(pages.repartition(7)).collect() == [wrapper_row]


def test_infers_common_layout_after_thousands_of_rare_layouts(spark, either_size):
    rare_layouts = [
        (
            f"https://site.example/t/{n}",
            f'<div class="{make_unique_class_name(n)}"><p>Note {n}',
            f"Note {n}",
        )
        for n in range(12_000)
    ]
    duplicates = [
        ("https://site.example/again", "<article><p>Again</article>", "Again")
    ] * 5
    edge_cases = [
        ("https://site.example/none", None, ""),
        ("https://small.example/", "<p>One", "One"),
    ]
    pages = frame(
        spark,
        PAGE_SCHEMA,
        [*rare_layouts, *duplicates, *edge_cases, *map(unmarked_page, range(1, 40))],
    )
    assert_rows_equal(
        extract_main_text(pages).select("url", "text"), pages.select("url", "expected")
    )


@pytest.mark.parametrize("links", [600, 1_200])
def test_wrappers_inferred_from_large_pages_apply_to_later_crawl(spark, links):
    menu = "".join(
        f'<div class="{make_unique_class_name(n)}"><a href="/">Go</a></div>'
        for n in range(links)
    )
    rows = [
        ("https://site.example/", "<p>Front", "Front"),
        *map(unmarked_page, range(1, 12)),
    ]
    rows = [(url, menu + page_html, text) for url, page_html, text in rows]
    wrappers = infer_wrappers(frame(spark, PAGE_SCHEMA, rows[:-1]))
    new_pages = frame(spark, PAGE_SCHEMA, rows[-1:])
    assert_rows_equal(
        extract_main_text(new_pages, wrappers).select("text"),
        new_pages.select("expected"),
    )


def test_single_and_repeated_groups_have_same_slot_paths():
    single, repeated = (
        parse_page(f"<p>a<dl>{'<dt>b<dd>c' * n}</dl><p>d")[0] for n in (1, 2)
    )
    assert single.slots_by_path().keys() == repeated.slots_by_path().keys()
    assert len(single.slots_by_path()) == 4


def test_removes_boilerplate_and_handles_edge_case_pages(spark):
    html_with_boilerplate = (
        "<head><title>T</title><style>p{}</style></head><header><h1>Site</h1></header>"
        '<div class="cookieBanner">We use cookies.</div><form><main><article><header><h1>Title</h1>'
        "</header><p title='a>b'>One &amp; <b>t</b>wo\n\t three<script>x='</p>'</script> &#233;"
        '<div class="ad-slot">Buy</div><aside>Aside</aside><ul><li>Four<li>1 < 2</ul><!-- <p>no -->'
        '<form><p>Mail</form><p hidden>No<p>Five<button>Go</button><section id="comments">'
        f"<article><p>{prose(1, 500)}</article></section></article></main></form><footer>F</footer>"
    )
    long_page_lines = prose(2, 60_000).split("\n")
    rows = [
        (
            "http://a.example/",
            html_with_boilerplate,
            "Title\nOne & two three é\nFour\n1 < 2\nFive",
        ),
        *[
            (
                "http://b.example/",
                "<article><h2>Same</h2><p>Again</article>",
                "Same\nAgain",
            )
        ]
        * 5,
        (
            "http://c.example/",
            "".join(f"<p>{line}</p>" for line in long_page_lines),
            "\n".join(long_page_lines),
        ),
        ("http://d.example/", "<div>" * 5_000 + "deep", "deep"),
        ("http://e.example/", "<nav>Menu</nav><footer>End</footer>", ""),
        ("not a url", '<article><p>Cut off <a href="x', "Cut off"),
        ("http://f.example/", "<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        (None, "bare text", "bare text"),
        (None, None, ""),
        ("", "", ""),
    ]
    pages = with_conflicting_columns(frame(spark, PAGE_SCHEMA, rows))
    result_df = extract_main_text(pages)
    assert result_df.columns == [*pages.columns, "text"]
    assert_rows_equal(result_df.select("url", "text"), pages.select("url", "expected"))


def test_removes_boilerplate_and_template_at_any_nesting_depth(spark):
    semantic_html = (
        '<nav>Menu</nav><article><p>Story<div class="ad">Buy</div></article><footer>End'
    )
    base_pages = [(None, semantic_html, "Story"), *map(unmarked_page, range(1, 6))]
    rows = [
        (f"https://{depth}.example/{n}", "<div>" * depth + page_html, text)
        for depth in (60, 1_500, 5_000)
        for n, (_, page_html, text) in enumerate(base_pages)
    ]
    pages = frame(spark, PAGE_SCHEMA, rows)
    assert_rows_equal(
        extract_main_text(pages).select("url", "text"), pages.select("url", "expected")
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, PAGE_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_main_text_of_crawled_pages_matches_article_element(spark, data_dir, scale):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    sf_dir = Path(data_dir).with_name(scale)
    pages = pq.read_table(sf_dir / "pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    assert_rows_equal(
        page_main_text(spark, str(sf_dir)), [(*row, len(row[2])) for row in expected]
    )
