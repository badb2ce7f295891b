"""Main-text extraction by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The node with the largest sum of child
densities is the core of the article. The minimum density on the path from that node to the body is the page's
threshold. Other subtrees that meet the threshold contribute their own densest node if it has a similar structure, so
that multi-part articles are extracted in full.

Text is down-weighted if its markup has boilerplate hints or it belongs to a post in a thread; neither signal removes
text by itself. Posts are independent texts, so their densities are not summed, however many there are.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from statistics import median, mode

from pyspark.sql import DataFrame

from wallchart.llm.batches import add_computed_columns
from wallchart.llm.columns import sanitize_text
from wallchart.llm.pages.dom import HEADING_TAGS, PARAGRAPH_TAGS, Node, parse_page

# Minimum link count and link-text ratio for a block to be treated as a menu, regardless of its position.
_MENU_LINKS, _MENU_SHARE = 3, 0.7
_CONTAINER_TAGS = ("div", "section", "article", "li", "blockquote")
# Character weights under the strongest boilerplate hint and inside a post. A hint of 0.5 gives a weight of about 1/6.
_FURNITURE_WEIGHT, _POST_WEIGHT = 0.001, 0.1
# A node with a boilerplate hint is kept if its weighted density reaches this fraction of the article's block median.
_MIN_DENSITY_RATIO = 0.05
# Matches comment section headings, such as "Comments (12)" or "3 responses to ...".
_COMMENT_HEADING_PATTERN = re.compile(
    r"(readers?'? |user )?(comments|replies)( ?\(\d+\))?:?|\d+ (comments?|repl(y|ies)|responses?)( (on|to) [\"“].*)?",
    re.IGNORECASE,
)


@dataclass
class DensityStats:
    """Text density statistics for a node's subtree. ``weight`` is the weighted character count."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    weight: float = 0.0
    density: float = 0.0
    density_sum: float = 0.0
    densest: Node | None = None

    @property
    def weighted(self) -> float:
        """The density scaled by the mean character weight."""
        return self.density * self.weight / max(self.chars, 1)


def composite_density(node: DensityStats, body: DensityStats) -> float:
    """Return characters per tag, scaled by a log factor that favors nodes with few links on link-heavy pages."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_weight = node.chars / (node.chars - node.link_chars) * node.link_chars
    base = math.log(
        link_weight + max(body.link_chars, 1) / body.chars * node.chars + math.e
    )
    return (
        node.chars
        / tags
        * math.log(
            max(node.chars / max(node.link_chars, 1) * tags / max(node.links, 1), 2),
            base,
        )
    )


def _find_repeated_containers(nodes: list[Node]) -> dict[Node, tuple[list[Node], str]]:
    """Group sibling containers by leading structure, as ``{first container: (containers, tag of first text)}``."""
    first_text_tags, groups = {}, defaultdict(list)
    for node in reversed(nodes[1:]):
        if node.text or node in first_text_tags:
            first_text_tags[node.parent] = first_text_tags.get(node, node.parent.tag)
    for container in (
        node
        for node in nodes
        if node.tag in _CONTAINER_TAGS and node in first_text_tags
    ):
        groups[
            container.parent,
            container.tag,
            container.children[0].tag,
            first_text_tags[container],
        ].append(container)
    return {
        group[0]: (group, signature[-1])
        for signature, group in groups.items()
        if len(group) > 1
    }


def _is_prose(node: Node) -> bool:
    return node.tag in ("p", *HEADING_TAGS) and any(
        len(child.text) > 2 * child.link_chars for child in node.children
    )


def find_posts(nodes: list[Node]) -> set[Node]:
    """Find thread posts: repeated sibling containers that appear after the page's body text has started.

    Body text starts at a paragraph that follows a heading or another paragraph. Siblings of that paragraph are not
    posts. Neither are sections that start with h1-h3, unless the body text was in an ``<article>`` that has closed.
    """
    repeated = _find_repeated_containers(nodes)
    posts = set()
    article_of = {None: None}
    in_boilerplate = {None: False}
    prose_parents, body_text = set(), None
    for node in nodes:
        article_of[node] = node if node.tag == "article" else article_of[node.parent]
        in_boilerplate[node] = in_boilerplate[node.parent] or node.hint == 1
        if body_text and node in repeated and node.parent is not body_text.parent:
            containers, first_text_tag = repeated[node]
            if first_text_tag not in ("h1", "h2", "h3") or article_of[
                body_text
            ] not in (None, article_of[node.parent]):
                posts.update(containers)
        if not body_text and not in_boilerplate[node] and _is_prose(node):
            if node.tag == "p" and (
                node.parent in prose_parents or node.parent.parent in prose_parents
            ):
                body_text = node
            prose_parents.add(node.parent)
    return posts


def measure_densities(nodes: list[Node], posts: set[Node]) -> dict[Node, DensityStats]:
    """Compute density statistics bottom-up, avoiding recursion to support any nesting depth."""
    weights, stats = {None: 1.0}, {}
    for node in nodes:
        weights[node] = (
            weights[node.parent]
            * _FURNITURE_WEIGHT**node.hint**2
            * _POST_WEIGHT ** (node in posts)
        )
        stats[node] = DensityStats(
            len(node.text),
            node.link_chars,
            node.links,
            node.links,
            len(node.text) * weights[node],
        )
    for node in reversed(nodes[1:]):
        node_stats = stats[node]
        parent_stats = stats[node.parent]
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.tags += node_stats.tags + bool(node.tag)
        parent_stats.links += node_stats.links
        parent_stats.weight += node_stats.weight
    for node in reversed(nodes):
        node_stats = stats[node]
        node_stats.density = composite_density(node_stats, stats[nodes[0]])
        if not node.children:
            continue
        node_stats.density_sum = sum(
            stats[child].weighted for child in node.children if child not in posts
        )
        node_stats.density_sum += max(
            (stats[child].weighted for child in node.children if child in posts),
            default=0,
        )
        # A single paragraph, however long, is only part of the article and never its container.
        is_container = (
            node.tag not in PARAGRAPH_TAGS and node_stats.chars > node_stats.link_chars
        )
        candidates = [stats[child].densest for child in node.children] + [
            node if is_container else None
        ]
        node_stats.densest = max(
            filter(None, candidates), key=lambda n: stats[n].density_sum, default=None
        )
    return stats


def _path_to_body(node: Node | None) -> list[Node]:
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _most_common_child_tag(node: Node) -> str:
    return mode(child.tag for child in reversed(node.children))


def _is_article_continuation(node: Node, root: Node, common_child_tag: str) -> bool:
    """Check whether a dense node continues the article (as a sibling paragraph or similar container) or stands alone."""
    if root.tag == "article":
        return False
    if node.tag in PARAGRAPH_TAGS or node.tag in ("", "blockquote", "ul", "ol"):
        return node.parent is root.parent and node.parent.tag != "body"
    return (
        node.tag == root.tag
        and len(node.children) > 1
        and _most_common_child_tag(node) == common_child_tag
    )


def _find_outline_nodes(path: list[Node]) -> set[Node]:
    """Find headings and sections that belong with the selected subtree by position, even if too short to be dense."""
    root = path[0]
    first_child_tag = path[0].children[0].tag
    outline_nodes = set()
    if (
        first_child_tag == "h1"
        or root.tag == "article"
        and any(child.tag in HEADING_TAGS for child in root.children)
    ):
        return outline_nodes
    for node in path[:-1][:2]:
        siblings = node.parent.children
        outline_nodes.update(
            sibling
            for sibling in siblings[: siblings.index(node)]
            if sibling.tag in HEADING_TAGS
        )
    if root.tag == "section" and len(path) > 2:
        signatures = ("p", ""), (root.tag, first_child_tag)
        outline_nodes.update(
            n
            for n in root.parent.children
            if n.children and (n.tag, n.children[0].tag) in signatures
        )
    return outline_nodes


def _select_content_roots(
    nodes: list[Node], stats: dict[Node, DensityStats], densest: Node, posts: set[Node]
) -> tuple[set[Node], list]:
    """Return the content roots, and the path to the body from the root that contains the densest node."""
    path = _path_to_body(densest)
    if enclosing_article := next(
        (node for node in path if node.tag == "article"), None
    ):
        path = _path_to_body(enclosing_article)
    elif len(path) > 2 and len(densest.children) == 1:
        path = path[1:]

    threshold = min(stats[node].density for node in path)
    common_child_tag = _most_common_child_tag(path[0])
    roots = {path[0], *_find_outline_nodes(path)}
    ancestors = set(path[1:])
    visited = {nodes[0]}
    for node in nodes[1:]:
        if (
            node.parent in visited
            and node not in roots
            and node not in posts
            and stats[node].density >= threshold
        ):
            if node in ancestors:
                visited.add(node)
            elif _is_article_continuation(
                candidate := stats[node].densest or node, path[0], common_child_tag
            ):
                roots.add(candidate)
    return roots, path


def _strip_trailing_comments(text_nodes: list[Node], nodes: list[Node]) -> list[Node]:
    """Remove a trailing comment section: a comment heading followed only by repeated containers."""
    heading_indices = [
        i
        for i, n in enumerate(text_nodes)
        if n.parent.tag in HEADING_TAGS and _COMMENT_HEADING_PATTERN.fullmatch(n.text)
    ]
    if not heading_indices or not (start := heading_indices[-1]):
        return text_nodes
    repeated = {
        n for group, _ in _find_repeated_containers(nodes).values() for n in group
    } - set(_path_to_body(text_nodes[start]))
    for node in nodes:
        if node.parent in repeated:
            repeated.add(node)
    return (
        text_nodes[:start]
        if repeated.issuperset(text_nodes[start + 1 :])
        else text_nodes
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed to single spaces."""
    nodes = parse_page(html)
    posts = find_posts(nodes)
    stats = measure_densities(nodes, posts)
    if not (densest := stats[nodes[0]].densest):
        return ""
    roots, path = _select_content_roots(nodes, stats, densest, posts)
    threshold = min(stats[node].density for node in path)
    densest_path = set(_path_to_body(densest))
    median_density = median(
        [stats[child].weighted for child in densest.children if not child.hint]
        or [stats[densest].weighted]
    )

    content, excluded = set(), set()
    for node in nodes:
        node_stats = stats[node]
        is_sparse = node.tag in ("div", "section") and node_stats.density < threshold
        is_menu = node_stats.link_chars >= _MENU_SHARE * node_stats.chars and (
            node_stats.links >= _MENU_LINKS or is_sparse
        )
        is_boilerplate = (
            node.hint and node_stats.weighted < _MIN_DENSITY_RATIO * median_density
        )
        is_reply = node in posts and node.parent not in content
        is_headline = (
            node.tag in HEADING_TAGS
            and node.parent.tag == "header"
            and node.parent.parent in content
        )
        if (
            node not in densest_path
            and not is_headline
            and (node.parent in excluded or is_boilerplate or is_reply)
        ):
            excluded.add(node)
        elif node in roots or is_headline or node.parent in content and not is_menu:
            content.add(node)
    text_nodes = [node for node in nodes if node.text and node in content]
    blocks = [
        text_node.text for text_node in _strip_trailing_comments(text_nodes, nodes)
    ]
    return (
        ""
        if len(blocks) == 1 and any(node.hint == 1 for node in densest_path)
        else "\n".join(blocks)
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column: the article without menus, headers, footers, sidebars, notices, ads, forms and comments.

    Null or empty HTML yields an empty string, as does a page whose best candidate is a single line of boilerplate.
    Malformed HTML is parsed on a best-effort basis. Density ties go to the first subtree. Pages are processed in full
    regardless of length or depth, and no shuffle is needed. Duplicate rows get the same text, an existing ``text``
    column is overwritten, and empty input returns an empty DataFrame.
    """
    return add_computed_columns(
        pages,
        sanitize_text(html),
        lambda batch: [list(map(main_text, batch.to_pylist()))],
        "text string",
    )
