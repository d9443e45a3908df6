"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree whose nodes are element paths in the page layout. A node
that repeats the same few styles and texts on every page has low entropy and is treated as template
boilerplate. Each page is then pruned to its important branches.

The tree is built by aggregation, as a table with one row per node. No single task collects all of
a host's pages, so the input can be arbitrarily skewed by host.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    sha1,
    struct,
    unhex,
    when,
    zeroifnull,
)

from gatebook.distributed.joins import is_broadcastable, join_skewed_lookup
from gatebook.distributed.workspace import checkpoint_to_parquet
from gatebook.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    sanitize_text,
)
from gatebook.llm.page_outline import Outline, read_outline, signed_hash
from gatebook.llm.page_pruning import StyleTreeNode, extract_article_text

NOISE_THRESHOLD = 0.75
# Two pages that share a text may just be two versions of one article.
_MIN_TEMPLATE_PAGES = 3
_FEATURE_COLUMNS = ["root", "path", "is_style", "feature", "page"]
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Compute ``n_styles`` and importance scores for each ``path`` that occurs more than once.

    Entropies use the node's occurrence count as the log base. ``presentation`` is the entropy of
    its styles, and ``content`` is 1 minus the mean entropy of its texts' distribution over pages.
    Pages are deduplicated by titles and longest block, so duplicate articles are not mistaken for
    noise. A text at the same path on most of a host's pages becomes a leaf with zero importance.
    """

    def extract_batch_features(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, "html"):
            feature_rows = set().union(*map(_extract_features, _parse_outlines(chunk)))
            yield pa.record_batch(
                list(map(pa.array, zip(*feature_rows))), _FEATURE_COLUMNS
            )

    schema = "root long, path long, is_style boolean, feature long, page long"
    page_features = map_batches(
        _prepare_pages(pages).select("site", "html"), extract_batch_features, schema
    ).distinct()
    by_feature = page_features.groupBy("root", "path", "is_style", "feature")
    feature_counts = checkpoint_to_parquet(by_feature.agg(count("*").alias("n")))
    is_style, n = col("is_style"), col("n")
    occurrences = F.sum(when(is_style, n))
    node_stats = feature_counts.groupBy("path").agg(
        count_if(is_style).alias("n_styles"),
        log(occurrences).alias("base"),
        (F.sum(when(is_style, n * log(n))) / occurrences).alias("style_repeats"),
        zeroifnull(avg(when(~is_style, log(n)))).alias("text_repeats"),
    )
    branches = node_stats.filter(col("base") > 0).select(
        "path",
        "n_styles",
        F.round(1 - col("style_repeats") / col("base"), 6).alias("presentation"),
        F.round(1 - col("text_repeats") / col("base"), 6).alias("content"),
    )
    return branches.unionByName(_find_template_leaves(feature_counts))


def extract_main_text(
    pages: DataFrame, tree: DataFrame | None = None, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty ``html`` yields empty text, and long pages are not truncated. Pages
    without a host are treated as one site. Duplicate rows and null ids are preserved, and other
    columns are ignored. If no precomputed ``tree`` is passed, one is built from ``pages``.

    The tree is broadcast if its row count is small enough, and otherwise joined to the pages.
    """
    tree = checkpoint_to_parquet(build_style_tree(pages)) if tree is None else tree
    prepared, broadcast_tree = _prepare_pages(pages), None
    if is_broadcastable(tree):
        broadcast_tree = pages.sparkSession.sparkContext.broadcast(
            _index_by_path(tree.toArrow().to_pylist())
        )
    else:
        prepared = _with_page_nodes(prepared, tree)

    def prune_pages(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, "html"):
            texts = []
            for row, outline in enumerate(_parse_outlines(chunk)):
                nodes = (
                    broadcast_tree.value
                    if broadcast_tree
                    else _index_by_path(chunk["nodes"][row].as_py() or [])
                )
                texts.append(extract_article_text(outline, nodes, threshold))
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    schema = prepared.select("page_id", "url", col("html").alias("text")).schema
    return map_batches(prepared, prune_pages, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def _find_template_leaves(feature_counts: DataFrame) -> DataFrame:
    recurring = feature_counts.filter(col("n") >= _MIN_TEMPLATE_PAGES)
    page_counts = recurring.filter(isnull("is_style")).select(
        "root", col("n").alias("n_pages")
    )
    texts = join_skewed_lookup(
        recurring.filter(~col("is_style")), page_counts, ["root"]
    )
    leaves = texts.filter(2 * col("n") > col("n_pages")).select(
        col("feature").alias("path")
    )
    return leaves.withColumns(
        dict(zip(StyleTreeNode._fields, map(lit, StyleTreeNode(0, 0.0, 0.0))))
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    site = lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id", "url", site.alias("site"), sanitize_text("html").alias("html")
    )


def _parse_outlines(chunk: pa.RecordBatch) -> Iterator[Outline]:
    return map(read_outline, chunk["html"].to_pylist(), chunk["site"].to_pylist())


def _extract_features(outline: Outline) -> set[tuple[int, int, bool | None, int, int]]:
    """Return one row per style and per text, plus a page-level row with null ``is_style``."""
    titles = [text for element, text in outline.blocks if element.tag in ("h1", "h2")]
    longest_text = max((text for _, text in outline.blocks), key=len, default="")
    page_hash = signed_hash("\n".join([*titles, longest_text]))
    root = outline.elements[0].path
    styles = {
        (root, element.path, True, signed_hash(element.style), page_hash)
        for element in outline.elements
    }
    texts = {
        (root, element.path, False, element.leaf(text), page_hash)
        for element, text in outline.blocks
    }
    return {(root, root, None, 0, page_hash), *styles, *texts}


def _distinct_paths(outline: Outline) -> list[int]:
    leaves = {element.leaf(text) for element, text in outline.blocks}
    return list({element.path for element in outline.elements} | leaves)


def _index_by_path(nodes: Iterable[dict]) -> dict[int, StyleTreeNode]:
    return {node.pop("path"): StyleTreeNode(**node) for node in nodes}


def _with_page_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Add a ``nodes`` column with the ``tree`` rows matching each page's elements and texts."""

    def list_paths(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, "html"):
            paths = list(map(_distinct_paths, _parse_outlines(chunk)))
            yield pa.record_batch({"digest": chunk["digest"], "paths": paths})

    pages = pages.withColumn("digest", unhex(sha1(concat_ws(" ", "site", "html"))))
    path_lists = map_batches(pages, list_paths, "digest binary, paths array<long>")
    paths = checkpoint_to_parquet(
        path_lists.select("digest", explode("paths").alias("path")).distinct()
    )
    nodes = collect_list(struct("path", *StyleTreeNode._fields)).alias("nodes")
    nodes_by_page = (
        join_skewed_lookup(paths, tree, ["path"]).groupBy("digest").agg(nodes)
    )
    return join_skewed_lookup(pages, nodes_by_page, ["digest"], "left")
