"""Tests for article extraction and boilerplate removal on synthetic websites."""

import html
import re

import pytest

from gatebook.distributed import joins
from gatebook.llm import queries
from gatebook.llm.page_outline import read_outline
from gatebook.llm.page_pruning import extract_article_text
from gatebook.llm.style_tree import NOISE_THRESHOLD, build_style_tree, extract_main_text
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = "Our letters arrive each Friday, and you may leave the list at any time."


def line(seed, n_words=30):
    return " ".join(prose(seed, n_words).split())


def article(article_id):
    return [
        line(article_id, 5),
        *(line(1000 + 10 * article_id + n) for n in range(2 + article_id % 3)),
    ]


def unmarked_page(article_id):
    """Build a page with no semantic markup to distinguish the template from the article."""
    title, *paragraphs = article(article_id)
    return (
        f"<html><body><div class='k1'><p>{line(-1)}</p></div><div class='k2'><h1>{title}</h1>"
        f"<p>{paragraphs[0]}</p><div class='q{article_id}'><p>{NOTICE}</p></div>"
        f"<p>{'<p>'.join(paragraphs[1:])}</div><div>{line(-2, 60)}</div></body></html>"
    )


def extract_without_site_model(page):
    return extract_article_text(read_outline(page, "site"), {}, NOISE_THRESHOLD)


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_entropy_detects_template_without_markup_hints(
    spark, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    article_ids = [*range(12), *[3] * 8]
    rows = [
        (n, f"https://A.example:80/{n}", unmarked_page(article_id))
        for n, article_id in enumerate(article_ids)
    ]
    rows.append((99, "http://b.example/", unmarked_page(0)))
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text.split("\n") for row in actual[:-1]] == [
        article(article_id) for article_id in article_ids
    ]
    assert NOTICE in actual[-1].text


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_removes_paragraph_repeated_on_most_pages_of_host(
    spark, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    sites = {
        "most": [article(n) + [NOTICE] * (n < 4) for n in range(6)],
        "half": [article(n) + [NOTICE] * (n < 3) for n in [*range(6), 0, 0, 0]],
        "retitled": [[line(n, 5), *article(9)[1:]] for n in range(4)],
        "revised": [[*article(9), line(n, 50)] for n in range(2)],
    }
    pages = [(site, blocks) for site, articles in sites.items() for blocks in articles]
    rows = [
        (n, f"//{site}", f"<article><h1>{'<p>'.join(blocks)}</article>")
        for n, (site, blocks) in enumerate(pages)
    ]
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text.split("\n") for row in actual] == [
        [block for block in blocks if (site, block) != ("most", NOTICE)]
        for site, blocks in pages
    ]


def test_list_unique_to_duplicated_article_is_not_boilerplate(spark):
    pages = [unmarked_page(n) for n in range(6)]
    pages += [unmarked_page(9).replace("</h1>", "</h1><ul><li>one point</ul>")] * 3
    pages_df = spark.createDataFrame(
        [(n, "//a", page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )
    (text,) = {
        row.text for row in extract_main_text(pages_df).filter("page_id > 5").collect()
    }
    assert "one point" in text and NOTICE not in text


def test_style_tree_computes_node_entropies(spark):
    rows = [
        (n, "//x/", f"<h2>same</h2><p>text {n}</p>" + "<ul></ul>" * (n % 2))
        for n in range(4)
    ]
    nodes = build_style_tree(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    tree = {row.path: row[1:] for row in nodes}
    root, heading, paragraph = (
        element.path for element in read_outline(rows[0][2], "x").elements
    )
    assert (tree[root], tree[heading], tree[paragraph]) == (
        (2, 0.5, 1),
        (1, 0, 0),
        (1, 0, 1),
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>{x}</nav><main><article><header>{t}</header>{b}"
        "<aside>{x}</aside><section id='comments'><article>{x}</article></section>"
        "</article></main>",
        "<form><div class='has-sidebar'><div class='post'>{t}{b}<form>{x}</form></div>"
        "<div class='sideBar widget'>{x}</div></div></form><div class='cookie-note'>{x}</div>",
        "<table><tr><td><a href=/>Home</a> <a href=/a>About</a><td>{t}{b}<td>{x}</table>{x}",
        "<div><div>{t}<div>{b}</div></div>"
        "<div><div><p>{x}</p></div><div><p>{x}</p></div></div></div>",
        "<div role=main>{t}<p hidden>{x}</p>{b}<span class=ad>{x}</span><button>{x}</button>"
        "<ul><li><a href=/1>{x}</a><li><a href=/2>{x}</a></ul></div><p>{x}</p>",
        "<noscript><p>{x}</noscript><template><li>{x}</template><article>{t}{b}</article>",
        "<article>{t}<ins class=advert><p>{x}</ins>{b}</article>",
        "<div>{t}{b}</div><div><article><h3>{x}</h3></article><article>{x}</article></div>",
    ],
)
def test_markup_heuristics_extract_article_from_single_page_site(layout):
    title, *paragraphs = article(1)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    page = layout.format(t=f"<h1>{title}</h1>", b=body, x=line(7, 20))
    assert extract_without_site_model(page).split("\n") == article(1)


def test_decodes_entities_and_handles_malformed_html():
    page = (
        "<title>t</title><script>x='</p><p>no'</script><article><h1> A &amp;\n B&#33; </h1>"
        "<!-- c --><p><b>one<br>two<p>th<i>re</i>e &lt;b&gt; <a href=x>link</a></b></div><![odd[ x ]]>"
        "<ul><li>a<li>b</ul><style>p{}</style>tail"
    )
    assert (
        extract_without_site_model(page)
        == "A & B!\none two\nthree <b> link\na\nb\ntail"
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 5000 + "deep"
    long_html = "".join(f"<p>{n}</p>" for n in range(50_000))
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "?", "plain é"),
        (4, "//a", nested_html),
        (5, "//b", long_html),
    ]
    pages_df = spark.createDataFrame(
        [*rows, *[(None, "//c", "<p>copy</p>")] * 2], PAGE_SCHEMA
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "site", "nodes")
    ).orderBy("page_id")
    expected_texts = [
        "copy",
        "copy",
        "",
        "",
        "plain é",
        "deep",
        "\n".join(map(str, range(50_000))),
    ]
    assert [(row.text, row.n_chars) for row in result_df.collect()] == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_articles_from_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    text_by_page = {
        row.page_id: row.text for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in queries.read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        assert text_by_page[page.page_id] == "\n".join(filter(None, texts))
