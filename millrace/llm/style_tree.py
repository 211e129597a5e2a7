"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree of layout boxes. A box is important if its contents
vary across pages, and boilerplate if every page repeats them. Two entropy-based scores,
normalized to the range 0 to 1, measure this:

- *presentation*: the entropy of the distribution of pages over the box's child sequences;
- *content*: 1 minus the entropy of the distribution of each of its own sentences over pages.

Repetition can't detect reader comments, rotating ads, or any boilerplate on a single-page host.
A box is therefore also treated as unimportant if its markup identifies it as boilerplate, or if
its link density is very high.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.arrays import as_strings, text_slices
from millrace.llm.dom import Block, Box, Page, signed_hash
from millrace.llm.url_filter import url_host
from millrace.operators.skew import lookup
from millrace.storage import materialize, stored

_MAX_BATCH_HTML_BYTES = 2 << 20
_SENTENCE_END = re.compile(r"[.!?|·] ")
# Weight of a box's contents in its composite importance when it has a single presentation style.
_ATTENUATION = 0.9
# Base weight, so the longest text is selected as the main text when the whole page is duplicated.
_MIN_WEIGHT = 0.05
# Main text score multiplier for a box that is inside article markup or also contains a title.
_ARTICLE_ODDS = 4
_MAX_LINK_DENSITY = 0.8
_UNSEEN_NODE_SCORES = {"content": 1.0, "importance": 1.0}
_FEATURES_SCHEMA = """node long, feature long, chars long,
    place struct<host: string, parent: long, depth: long, label: string>"""


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for pruning boilerplate branches from a site style tree.

    Attributes:
        threshold: a branch is pruned if its importance is below this fraction of the score of the
            page's main text. The cutoff is relative so that a duplicate page keeps its article.
        min_pages, min_share: a box is scored only if it appears on at least ``min_share`` of its
            host's pages and on at least ``min_pages`` pages (for a smaller host, on all pages,
            with a minimum of two). Unscored boxes have importance 1. ``min_share`` also limits
            the size of a host's tree to a multiple of its average page size.
    """

    threshold: float = 0.35
    min_pages: int = 3
    min_share: float = 0.05


def build_site_style_trees(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return the scored boxes of each host, built from the ``url`` and ``html`` of ``pages``.

    Each row has ``host``, ``node``, ``parent``, ``depth``, ``label``, the ``pages`` and ``styles``
    counts, ``own_chars`` and ``branch_chars`` (excluding link text), and the ``presentation``,
    ``content`` and composite ``importance`` scores. Pages are merged by aggregating counts, so a
    large host is distributed across all tasks.
    """
    style_filter = "FILTER (WHERE place IS NOT NULL)"
    node_stats = (
        pages.select(url_host(F.col("url")).alias("host"), "html")
        .mapInArrow(_make_feature_extractor(), _FEATURES_SCHEMA)
        .groupBy("node", "feature", "place")
        .agg(F.count("*").alias("uses"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            F.max("place").alias("place"),
            F.expr(f"sum(uses) {style_filter} AS pages"),
            F.expr(f"count(*) {style_filter} AS styles"),
            F.expr(f"sum(chars) {style_filter} AS branch_chars"),
            F.expr(f"sum(uses * ln(uses)) {style_filter} AS style_sum"),
            F.expr("sum(IF(place IS NULL, chars, 0)) AS own_chars"),
            F.expr("sum(IF(place IS NULL, chars * ln(uses), 0)) AS text_sum"),
        )
        .where("pages > 1")
        .selectExpr(
            *("place.*", "node", "pages", "styles", "own_chars", "branch_chars"),
            "round(1 - style_sum / pages / ln(pages), 9) AS presentation",
            "round(1 - text_sum / greatest(own_chars, 1) / ln(pages), 9) AS content",
        )
    )
    with stored(node_stats) as nodes:
        host_sizes = nodes.where("depth = 0").selectExpr("host", "pages AS host_pages")
        min_pages = F.least("host_pages", F.lit(pruning.min_pages))
        is_frequent = F.col("pages") >= F.greatest(
            min_pages, F.col("host_pages") * pruning.min_share
        )
        scored_nodes = (
            lookup(nodes, host_sizes, "host").where(is_frequent).drop("host_pages")
        )
        schema = StructType(
            [*scored_nodes.schema, StructField("importance", DoubleType())]
        )
        return materialize(
            scored_nodes.groupBy("host").applyInArrow(_with_importance, schema)
        )


def extract_main_text(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    trees: DataFrame | None = None,
) -> DataFrame:
    """Add a ``text`` column with the main text of each page, given its ``url`` and ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. ``trees`` may come from an earlier crawl of the same sites; by default they
    are built from ``pages``.

    Null, empty and boilerplate-only pages produce an empty string. No page is rejected as too
    long or malformed. Pages without a host are treated as one site. Duplicate rows are counted
    separately, an existing ``text`` column is replaced, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def main_text_udf(
        hosts: pa.Array, htmls: pa.Array, site_trees: pa.Array
    ) -> pa.Array:
        texts = []
        for chunk in text_slices(htmls, _MAX_BATCH_HTML_BYTES):
            trees_by_host: dict[str, dict] = {}
            rows = zip(
                as_strings(hosts[chunk]), as_strings(htmls[chunk]), site_trees[chunk]
            )
            for host, html, tree in rows:
                if host not in trees_by_host:
                    trees_by_host[host] = {
                        node["node"]: node for node in tree.as_py() or ()
                    }
                blocks = _select_main_blocks(
                    Page(host, html), trees_by_host[host], pruning.threshold
                )
                texts.append(" ".join(block.text for block in blocks))
        return pa.array(texts, pa.string())

    trees = build_site_style_trees(pages, pruning) if trees is None else trees
    tree = F.collect_list(F.struct("node", "content", "importance")).alias("tree")
    host = url_host(F.col("url")).alias("host")
    keyed = pages.drop("text").select(host, F.struct("*").alias("row"))
    joined = lookup(keyed, materialize(trees.groupBy("host").agg(tree)), "host")
    return joined.select(
        "row.*", main_text_udf("host", "row.html", "tree").alias("text")
    )


def _make_feature_extractor():
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(_FEATURES_SCHEMA)))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["html"], _MAX_BATCH_HTML_BYTES):
                pages = zip(*(as_strings(column[chunk]) for column in batch.columns))
                rows = [
                    row
                    for host, html in pages
                    for row in _extract_features(host, Page(host, html))
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return extract_partition


def _extract_features(host: str, page: Page) -> Iterator[tuple]:
    """Yield a row with each box's style and tree position, plus one per distinct sentence in it."""
    branch_chars: Counter[int] = Counter()
    for box in page.boxes:
        branch_chars[box.key] += box.chars
    for key, box in {box.key: box for box in page.boxes}.items():
        style_hash = signed_hash(" ".join(child.label for child in box.children))
        position = host, box.parent and box.parent.key, box.depth, box.label
        yield key, style_hash, branch_chars[key], position
    sentence_chars: Counter[tuple[int, str]] = Counter()
    for block in page.blocks:
        non_link_ratio = 1 - block.link_chars / len(block.text)
        for sentence in _SENTENCE_END.split(block.text) if non_link_ratio else ():
            sentence_chars[block.box.key, sentence] += round(
                (len(sentence) + 2) * non_link_ratio
            )
    for (key, sentence), chars in sentence_chars.items():
        yield key, signed_hash(sentence), chars, None


def _with_importance(tree: pa.Table) -> pa.Table:
    """Add the composite importance of one host's boxes, computed bottom-up.

    A box's contents are weighted by text length, and text in unscored boxes has importance 1.
    """
    nodes = tree.to_pylist()
    scores_by_parent = defaultdict(list)
    for node in sorted(nodes, key=lambda node: (-node["depth"], node["node"])):
        child_scores = scores_by_parent[node["node"]]
        scores = [(node["own_chars"], node["content"]), *child_scores]
        scored_chars = sum(chars for chars, _ in scores)
        boilerplate_chars = sum(
            chars * (1 - importance) for chars, importance in scores
        )
        content_score = 1 - boilerplate_chars / max(
            1, scored_chars, node["branch_chars"]
        )
        weight = _ATTENUATION ** node["styles"] if child_scores else 1
        node["importance"] = (
            weight * content_score + (1 - weight) * node["presentation"]
        )
        scores_by_parent[node["parent"]].append(
            (node["branch_chars"], node["importance"])
        )
    return tree.append_column(
        "importance", pa.array([node["importance"] for node in nodes])
    )


def _select_main_blocks(
    page: Page, tree: Mapping[int, dict], threshold: float
) -> list[Block]:
    """Prune the low-importance branches of a page and return the remaining blocks."""
    plain_chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        if not block.box.furniture:
            block_link_chars = (
                0 if block.is_title and block.box.article else block.link_chars
            )
            plain_chars[block.box] += len(block.text) - block_link_chars
            link_chars[block.box] += block_link_chars
    text_boxes = {
        box
        for box in plain_chars
        if link_chars[box] <= _MAX_LINK_DENSITY * (link_chars[box] + plain_chars[box])
    }
    if not text_boxes:
        return []
    title_boxes = {block.box for block in page.blocks if block.is_title}
    titled_body_boxes = title_boxes.intersection(
        block.box for block in page.blocks if not block.is_title
    )

    def score_box(box: Box) -> tuple[bool, float]:
        weighted_chars = (
            _MIN_WEIGHT + tree.get(box.key, _UNSEEN_NODE_SCORES)["content"]
        ) * plain_chars[box]
        boost = _ARTICLE_ODDS if box.article or box in titled_body_boxes else 1
        return bool(box.article and box.article.has_title), weighted_chars * boost

    main_box = max((box for box in page.boxes if box in text_boxes), key=score_box)
    min_score = threshold * tree.get(main_box.key, _UNSEEN_NODE_SCORES)["content"]
    main_path = set(_path(main_box))
    unpruned = set(main_path)
    for box in page.boxes[1:]:
        if (
            box.parent in unpruned
            and tree.get(box.key, _UNSEEN_NODE_SCORES)["importance"] >= min_score
        ):
            unpruned.add(box)
    selected = {
        box
        for box in text_boxes & unpruned
        if tree.get(box.key, _UNSEEN_NODE_SCORES)["content"] >= min_score
    }
    return _select_article_blocks(
        main_box, [block for block in page.blocks if block.box in selected], page
    )


def _select_article_blocks(
    main_box: Box, blocks: list[Block], page: Page
) -> list[Block]:
    """Return the ``blocks`` that belong to the article's container.

    The container is the marked-up article, or else the lowest common ancestor of ``main_box`` and
    its title. Siblings with the same CSS classes are included, as an ad may split the article.
    """
    last_index = max(
        index for index, block in enumerate(blocks) if block.box is main_box
    )
    title = next(
        (block for block in reversed(blocks[: last_index + 1]) if block.is_title), None
    )
    if not main_box.article and not title:
        return blocks
    main_path = set(_path(main_box))
    container = main_box.article or next(
        box for box in _path(title.box) if box in main_path
    )
    article_boxes = {container}
    for box in page.boxes:
        is_continuation = (
            box.parent is container.parent
            and box.classes
            and box.classes == container.classes
        )
        if is_continuation or box.parent in article_boxes:
            article_boxes.add(box)
    return [block for block in blocks if block.box in article_boxes or block is title]


def _path(box: Box | None) -> Iterator[Box]:
    while box:
        yield box
        box = box.parent
