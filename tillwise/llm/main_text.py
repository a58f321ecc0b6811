"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The layout trees of a host's pages are merged node by node. A node has low presentation importance if its child layout
is the same across pages, and low content importance if its text repeats; both are measured by entropy. For each page,
the two scores are combined bottom-up, and low-importance subtrees (the site template) are pruned.

Ads, comments and menus often vary between pages, and no template can be learned for a single-page host. Subtrees are
therefore also pruned if their markup identifies them as boilerplate or their link density is high.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lower,
    posexplode,
    regexp_extract,
    struct,
)
from xxhash import xxh3_64_intdigest

from tillwise.llm.frames import unique_column_name
from tillwise.llm.markup import LayoutBox, Page
from tillwise.llm.texts import sanitize_utf8
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?!(?:has|with|no|tag|category)-|(?:article|entry|post|story)-header)(?:.*-)?"
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination"
    r"|popup|promo|related|replies|reply|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:-|$)"
)

_MAX_LINK_DENSITY = 0.6

# A box with the title and more than this fraction of the page text is a wrapper, not boilerplate, regardless of name.
_WRAPPER_SHARE = 0.5

# Score multiplier per article cue (landmark or title), and the article's minimum share of the text if there is no cue.
_CUE_FACTOR = 8
_ARTICLE_SHARE = 0.8

_NODE_TYPE = pa.struct(
    {"node": pa.int64(), "style": pa.int64(), "texts": pa.list_(pa.int64())}
)
_OUTLINE_DDL = "array<struct<node: bigint, style: bigint, texts: array<bigint>>>"
_ROOT = 0


def build_style_trees(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return one row per ``host``, whose ``nodes`` hold a style count and presentation and content importance.

    Both importance scores are entropies between 0 and 1, with the node's page count as the log base. Only template
    candidates are included: nodes on at least ``min_pages`` pages and at least ``min_share`` of the host's pages. This
    limits a host's row to ``1 / min_share`` times the size of its average page tree. Pages without a host are dropped.
    """

    def build_outlines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(Page(html.as_py())) for html in htmls], pa.list_(_NODE_TYPE)
        )

    host_pages_df = pages.select(_extract_host().alias("host"), "html").where(
        "host != ''"
    )
    nodes_df = host_pages_df.select(
        "host", inline(arrow_udf(build_outlines, _OUTLINE_DDL)(sanitize_utf8("html")))
    )
    features_df = nodes_df.select(
        "host", "node", posexplode(array_prepend("texts", col("style")))
    )
    counts_df = features_df.groupBy(
        "host", "node", expr("pos = 0 as is_style"), "col"
    ).agg(F.count("*").alias("n"))
    stats_df = counts_df.groupBy("host", "node").agg(
        expr("sum(n) filter (where is_style) as pages"),
        expr("count_if(is_style) as styles"),
        expr(
            "sum(n * ln(n)) filter (where is_style) / sum(n) filter (where is_style) as style_sameness"
        ),
        expr(
            "sum(n * ln(n)) filter (where not is_style) / sum(n) filter (where not is_style) as text_sameness"
        ),
    )
    stats_df = materialize(stats_df.where(col("pages") >= max(min_pages, 2)))
    hosts_df = stats_df.where(col("node") == _ROOT).selectExpr(
        "host", "pages as host_pages"
    )
    importance_expr = """struct(
        node,
        styles,
        round(1 - style_sameness / ln(pages), 6) as presentation,
        round(1 - coalesce(text_sameness, 0) / ln(pages), 6) as content)"""
    frequent_df = lookup_join(stats_df, hosts_df, ["host"]).where(
        col("pages") >= col("host_pages") * min_share
    )
    return frequent_df.groupBy("host").agg(
        collect_list(expr(importance_expr)).alias("nodes")
    )


def extract_main_text(
    pages: DataFrame, trees: DataFrame | None = None, threshold: float = 0.3
) -> DataFrame:
    """Extract the main content of ``html`` into a ``text`` column, using the style tree of the host in ``url``.

    Style trees are built from ``pages`` unless provided. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line. A subtree is pruned if its importance is below ``threshold``
    times that of the page's main content, so an article is kept even if every page on its host is a duplicate.

    Null, empty and boilerplate-only HTML produce an empty string. If ``url`` is null or has no host, only the page's
    markup is used. There is no limit on page length or depth, and ties for the main content go to the first box.
    Duplicate rows count as separate pages and get identical text. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    site_col = unique_column_name(pages, "_site")
    # Materialize the trees so that Spark knows their size and broadcasts them only if they are small.
    trees = materialize(build_style_trees(pages)) if trees is None else trees

    def extract_batch(htmls: pa.Array, hosts: pa.Array, nodes: pa.Array) -> pa.Array:
        tree_cache: dict[str | None, dict] = {}
        texts = []
        for html, host, tree in zip(htmls, hosts.to_pylist(), nodes, strict=True):
            if host not in tree_cache:
                tree_cache[host] = {node["node"]: node for node in tree.as_py() or ()}
            texts.append(
                _extract_page_text(Page(html.as_py()), tree_cache[host], threshold)
            )
        return pa.array(texts, pa.string())

    joined_df = pages.join(
        trees.select(struct("host", "nodes").alias(site_col)),
        _extract_host() == col(site_col).host,
        "left",
    )
    text = arrow_udf(extract_batch, "string")(
        sanitize_utf8("html"), col(site_col).host, col(site_col).nodes
    )
    return joined_df.withColumn("text", text).drop(site_col)


def _extract_host() -> Column:
    return lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
        )
    )


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _compute_node_ids(boxes: list[LayoutBox]) -> list[int]:
    """Compute the ids that match boxes across pages by hashing parent id, label and index among same-label siblings."""
    ids, sibling_counts = [_ROOT], Counter()
    for box in boxes[1:]:
        sibling_counts[box.parent, box.label] += 1
        ids.append(
            _hash_text(
                f"{box.label} {sibling_counts[box.parent, box.label]}", ids[box.parent]
            )
        )
    return ids


def _build_outline(page: Page) -> list[tuple[int, int, list[int]]]:
    """Return each box's node id, the hash of its child labels, and the distinct hashes of its direct text blocks."""
    text_hashes: list[set[int]] = [set() for _ in page.boxes]
    for block in page.blocks:
        text_hashes[block.box].add(_hash_text(block.text))
    style_hashes = [
        _hash_text(" ".join(page.boxes[child].label for child in box.children))
        for box in page.boxes
    ]
    return list(
        zip(
            _compute_node_ids(page.boxes),
            style_hashes,
            map(list, text_hashes),
            strict=True,
        )
    )


def _extract_page_text(page: Page, tree: dict[int, dict], threshold: float) -> str:
    boxes = page.boxes
    nodes = [tree.get(node_id) for node_id in _compute_node_ids(boxes)]
    content_scores = [node["content"] if node else 1.0 for node in nodes]
    chars, link_chars, title_counts = ([0] * len(boxes) for _ in range(3))
    for block in page.blocks:
        chars[block.box] += len(block.text)
        link_chars[block.box] += block.link_chars
        title_counts[block.box] += block.tag == "h1"
    subtree_chars = _subtree_sums(boxes, chars)
    subtree_link_chars = _subtree_sums(boxes, link_chars)

    is_boilerplate = _propagate_to_descendants(
        boxes,
        _flag_boilerplate_markup(
            boxes, subtree_chars, _subtree_sums(boxes, title_counts)
        ),
    )
    text_scores = [
        (chars[i] - link_chars[i] + 1) * (0.1 + content_scores[i])
        for i in range(len(boxes))
    ]
    main_index = _find_main_content_box(
        boxes,
        [i for i, count in enumerate(chars) if count and not is_boilerplate[i]],
        text_scores,
        title_counts,
    )
    main_path = _path_to_root(boxes, main_index)

    importance = _compute_composite_importance(
        boxes, nodes, content_scores, chars, subtree_chars
    )
    is_noise = [
        importance[i] < threshold * content_scores[main_index]
        or subtree_link_chars[i] > _MAX_LINK_DENSITY * subtree_chars[i]
        for i in range(len(boxes))
    ]
    for i in main_path:
        is_noise[i] = False
    is_noise = _propagate_to_descendants(
        boxes,
        [
            noise or boilerplate
            for noise, boilerplate in zip(is_noise, is_boilerplate, strict=True)
        ],
    )

    retained_titles, retained_chars = (
        _subtree_sums(
            boxes,
            [
                0 if noise else count
                for count, noise in zip(counts, is_noise, strict=True)
            ],
        )
        for counts in (title_counts, chars)
    )
    in_article = _flag_article_boxes(boxes, main_path, retained_titles, retained_chars)
    return "\n\n".join(
        block.text
        for block in page.blocks
        if in_article[block.box] and not is_noise[block.box]
    )


def _find_main_content_box(
    boxes: list[LayoutBox],
    candidates: list[int],
    text_scores: list[float],
    title_counts: list[int],
) -> int:
    """Return the candidate with the highest text score, boosting boxes in a landmark or directly under a title."""
    in_landmark = _propagate_to_descendants(boxes, [_is_landmark(box) for box in boxes])

    def score_box(box_index: int) -> float:
        has_title = any(
            title_counts[i] for i in (box_index, boxes[box_index].parent) if i > 0
        )
        return text_scores[box_index] * _CUE_FACTOR ** (
            in_landmark[box_index] + has_title
        )

    return max(candidates, key=score_box, default=0)


def _compute_composite_importance(
    boxes: list[LayoutBox],
    nodes: list[dict | None],
    content_scores: list[float],
    chars: list[int],
    subtree_chars: list[int],
) -> list[float]:
    """Combine each box's presentation and subtree text importance. More styles give presentation a higher weight."""
    importance = [0.0] * len(boxes)
    for i in reversed(range(len(boxes))):
        weighted_sum = content_scores[i] * chars[i] + sum(
            importance[child] * subtree_chars[child] for child in boxes[i].children
        )
        importance[i] = weighted_sum / max(subtree_chars[i], 1)
        if node := nodes[i]:
            presentation_weight = 1 - 0.9 ** (node["styles"] - 1)
            importance[i] += presentation_weight * (
                node["presentation"] - importance[i]
            )
    return importance


def _flag_boilerplate_markup(
    boxes: list[LayoutBox], subtree_chars: list[int], subtree_titles: list[int]
) -> list[bool]:
    """Flag boxes whose markup indicates boilerplate, excluding article headers and main content wrappers."""
    in_landmark = _propagate_to_descendants(boxes, [_is_landmark(box) for box in boxes])
    in_article = _propagate_to_descendants(
        boxes, [box.tag == "article" for box in boxes]
    )
    contains_main = _subtree_sums(boxes, [box.tag == "main" for box in boxes])
    flags = [False]
    for i, box in enumerate(boxes[1:], 1):
        is_comment = box.tag == "article" and in_article[box.parent]
        is_marked = (
            is_comment
            or box.tag in _BOILERPLATE_TAGS
            or any(map(_BOILERPLATE_NAME_PATTERN.match, box.names))
        )
        is_content = (
            in_landmark[i]
            or subtree_chars[i] > _WRAPPER_SHARE * subtree_chars[0]
            and box.tag != "header"
        )
        flags.append(
            is_marked
            and not contains_main[i]
            and not (subtree_titles[i] and is_content)
        )
    return flags


def _is_landmark(box: LayoutBox) -> bool:
    return box.tag in ("article", "main") or "main" in box.names


def _flag_article_boxes(
    boxes: list[LayoutBox],
    main_path: list[int],
    subtree_titles: list[int],
    subtree_chars: list[int],
) -> list[bool]:
    """Flag boxes within the article and, unless it is an unnamed ``div`` or ``td``, within its same-label siblings.

    The article is the first landmark on the path from the main content to the root, falling back to the first box that
    contains a title, then to the first that contains most of the text.
    """
    candidates = [
        *(i for i in main_path if _is_landmark(boxes[i])),
        *(i for i in main_path if subtree_titles[i]),
        *(
            i
            for i in main_path
            if subtree_chars[i] >= _ARTICLE_SHARE * subtree_chars[0]
        ),
    ]
    article = boxes[candidates[0]]
    is_named = article.label not in ("div", "td")
    is_article_root = [
        is_named and (box.parent, box.label) == (article.parent, article.label)
        for box in boxes
    ]
    is_article_root[candidates[0]] = True
    return _propagate_to_descendants(boxes, is_article_root)


def _subtree_sums(boxes: list[LayoutBox], values: list[int]) -> list[int]:
    sums = list(values)
    for i in reversed(range(1, len(boxes))):
        sums[boxes[i].parent] += sums[i]
    return sums


def _propagate_to_descendants(boxes: list[LayoutBox], flags: list[bool]) -> list[bool]:
    """Return whether each box or any of its ancestors is flagged."""
    flags = list(flags)
    for i in range(1, len(boxes)):
        flags[i] = flags[i] or flags[boxes[i].parent]
    return flags


def _path_to_root(boxes: list[LayoutBox], box_index: int) -> list[int]:
    path = [box_index]
    while path[-1]:
        path.append(boxes[path[-1]].parent)
    return path
