"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, scaled down by its share of link text and links. An article
is many dense paragraphs under one parent, so the subtree whose children's densities have the largest sum
is selected. The lowest density on its path to the body is the threshold that other subtrees must reach.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.batches import map_texts
from tillhouse.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, Node, parse
from tillhouse.llm.furniture import (
    ARTICLE_NAMES,
    BOILERPLATE_HEADINGS,
    find_boilerplate_signals,
    is_unshown,
    get_name_tokens,
)
from tillhouse.llm.tables import sanitize_text

# Multiplier on a container's density sum, applied once for containing the headline and again for article markup.
MARKUP_BONUS = 3.0
# If the selected subtree has no headline, candidates that reach this fraction of its density sum are included too.
MIN_CANDIDATE_SCORE_RATIO = 0.6

_LINK_LIST_TAGS = CONTAINER_TAGS - {"td"} | {"dl", "ol", "ul"}
# A heading with more nodes than this is too large to be a short label such as "Comments".
_MAX_HEADING_NODES = 16


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the :func:`main_text` of its full ``html`` as ``text``.

    Null, empty and boilerplate-only pages produce empty text. Rows are processed independently, so null
    and duplicate ids and URLs pass through. Other columns are ignored, and empty input gives empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {"text": list(map(main_text, batch["html"].to_pylist()))}

    html_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return map_texts(
        html_df, extract_batch, "page_id long, url string, text string", "html"
    )


def main_text(html: str) -> str:
    """Return the article text in document order, with whitespace collapsed. Density ties go to the first subtree."""
    page = _Page(parse(html))
    parts = []
    for root in page.content_roots():
        block_ends = []
        for node in page.walk(
            root, lambda node: node is root or not page.is_link_list(node)
        ):
            while block_ends and block_ends[-1] <= node.index:
                parts.append(" ")
                block_ends.pop()
            if node.tag in BLOCK_TAGS or node.tag == "br":
                parts.append(" ")
                block_ends.append(node.end)
            parts.append(node.text)
        parts.append(" ")
    return " ".join("".join(parts).split())


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute composite text density, treating zero divisors as 1. The log base stays above 1 on pages without links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        max(
            chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars, 1
        )
        + math.e
    )
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


class _Page:
    """Per-node counts and densities for a page, computed after pruning hidden and boilerplate elements."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.article_around, self.mark_around = self._enclosing(
            "article"
        ), self._enclosing("article", "main")
        self._empty(is_unshown)
        self._empty_headed_furniture()
        self._empty(self._is_furniture)
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        self.density = [0.0] * len(nodes)
        self.density_sum = [0.0] * len(nodes)
        for node in self.shown:
            idx = node.index
            counts = (
                self.chars[idx],
                self.tags[idx],
                self.link_chars[idx],
                self.links[idx],
            )
            self.density[idx] = composite_density(*counts, link_ratio)
            if node.parent:
                self.density_sum[node.parent.index] += self.density[idx]

    def walk(
        self, root: Node, should_descend: Callable[[Node], bool] | None = None
    ) -> Iterator[Node]:
        """Yield a subtree in document order, skipping descendants of nodes that are pruned or fail ``should_descend``."""
        idx = root.index
        while idx < root.end:
            node = self.nodes[idx]
            yield node
            idx = (
                node.end
                if node.emptied or (should_descend and not should_descend(node))
                else idx + 1
            )

    def content_roots(self) -> list[Node]:
        """Return the roots of the subtrees that make up the main text, in document order."""
        body, headlines = self.nodes[0], self._headlines()
        headline_parents = {headline.parent for headline in headlines} - {body}
        # Semantic markup boosts a candidate's score, but selection is still based on density.
        semantic_roots = filter(
            None, (self.mark_around[headline.index] for headline in headlines)
        )
        bonus_counts = Counter(
            node
            for semantic_root in islice(semantic_roots, 1)
            for node in self.walk(semantic_root)
        )
        bonus_counts.update(headline_parents)
        best = self._widened(self._densest_in(body, bonus_counts), headline_parents)

        path = [best, *best.ancestors()]
        threshold = min(self.density[node.index] for node in path)
        ancestors, roots = set(path[1:]), [best]
        lacks_headline = not any(best.holds(headline) for headline in headlines)
        for branch in self.walk(body, ancestors.__contains__):
            if (
                branch not in ancestors
                and self.chars[branch.index]
                and self.density[branch.index] >= threshold
            ):
                candidate = self._densest_in(branch, {})
                is_dense = (
                    self.density_sum[candidate.index]
                    >= MIN_CANDIDATE_SCORE_RATIO * self.density_sum[best.index]
                )
                if branch is not best and (
                    self._continues(candidate, best, headline_parents)
                    or (lacks_headline and is_dense)
                ):
                    roots.append(candidate)
        # The headline is often just outside the selected subtree, on its own or in a wrapper element.
        inner_ancestors = ancestors - {body}
        nearby = [
            h
            for h in headlines
            if h.index < best.index
            and (h.parent in ancestors or h.parent.parent in inner_ancestors)
        ]
        if (
            lacks_headline
            and nearby
            and not any(root.holds(nearby[-1]) for root in roots)
        ):
            roots.append(nearby[-1])
        return sorted(roots, key=lambda root: root.index)

    def is_link_list(self, node: Node) -> bool:
        """Return whether the node is a container or list whose text is more than two-thirds link text."""
        idx = node.index
        return (
            node.tag in _LINK_LIST_TAGS
            and 3 * self.link_chars[idx] > 2 * self.chars[idx]
        )

    def _headlines(self) -> list[Node]:
        """Return the ``h1`` elements, falling back to article headings. The fallback skips linked headings as teasers."""
        headings = self._all(*HEADING_TAGS)
        article_headings = [
            node
            for node in headings
            if self.article_around[node.index] and not self.link_chars[node.index]
        ]
        return self._all("h1") or article_headings

    def _densest_in(self, root: Node, bonus_counts: Mapping[Node, int]) -> Node:
        """Return the top-scoring node among ``root`` and its containers. A lone paragraph or bold span is not an article."""
        containers = (
            node
            for node in self.walk(root)
            if node is root or node.tag in CONTAINER_TAGS
        )
        return max(
            containers,
            key=lambda node: self.density_sum[node.index]
            * MARKUP_BONUS ** bonus_counts.get(node, 0),
        )

    def _widened(self, densest: Node, headline_parents: set[Node]) -> Node:
        """Expand the selection to its enclosing article, if any, since the densest container may be only part of it."""
        path = [densest, *densest.ancestors()][:-1]
        articles = [node for node in path if node.tag == "article"]
        articles += [
            node
            for node in path
            if node in headline_parents and node in self.with_paragraphs
        ]
        return articles[0] if articles else densest

    def _continues(self, node: Node, best: Node, headline_parents: set[Node]) -> bool:
        """Return whether the node matches ``best`` in tag and class. Classless non-section nodes must share a headline."""
        css_class = node.attributes.get("class")
        if (node.tag, css_class) != (best.tag, best.attributes.get("class")):
            return False
        shares_headline = node.parent is best.parent and node.parent in headline_parents
        return (
            bool(css_class)
            or node.tag == "section"
            or (shares_headline and node in self.with_paragraphs)
        )

    def _children(self, node: Node) -> Iterator[Node]:
        return (
            child
            for child in self.walk(node, lambda current: current is node)
            if child is not node
        )

    def _enclosing(self, *tags: str) -> list[Node | None]:
        """Return each node's nearest ancestor with one of the given tags, or None."""
        ancestors = [None]
        for node in islice(self.nodes, 1, None):
            ancestors.append(
                node.parent if node.parent.tag in tags else ancestors[node.parent.index]
            )
        return ancestors

    def _all(self, *tags: str) -> list[Node]:
        return [
            self.nodes[idx]
            for idx in sorted(idx for tag in tags for idx in self.places[tag])
        ]

    def _count(self, root: Node, *tags: str) -> int:
        """Count the unpruned elements in a subtree that have one of the given tags."""
        return sum(
            bisect_left(self.places[tag], root.end)
            - bisect_left(self.places[tag], root.index)
            for tag in tags
        )

    def _is_furniture(self, node: Node) -> bool:
        signals = find_boilerplate_signals(node)
        in_article = self.article_around[node.index]
        if (signals == {"header"} and self._heads_a_text(node)) or (
            signals == {"discussion"} and in_article
        ):
            return False
        # Treat a nested article as a comment on the outer one.
        if signals or (node.tag == "article" and in_article):
            return not self._wraps_the_article(node)
        return node.tag == "h1" and self._is_site_name(node)

    def _heads_a_text(self, header: Node) -> bool:
        """Return whether a header belongs to an article or section rather than the site."""
        has_article_hint = header.tag in HEADING_TAGS or not get_name_tokens(
            header
        ).isdisjoint(ARTICLE_NAMES - {"main"})
        has_sibling_paragraphs = (
            header.parent is not self.nodes[0] and header.parent in self.with_paragraphs
        )
        return (
            has_article_hint
            or has_sibling_paragraphs
            or bool(self.mark_around[header.index])
        )

    def _wraps_the_article(self, node: Node) -> bool:
        """Names such as "sidebar-left", forms and unclosed headers are also found around the whole article."""
        has_most_text = 2 * self.chars[node.index] > self.chars[0]
        if self._count(node, "main"):
            return True
        if (
            node.tag == "form"
            and has_most_text
            and self._count(node, *HEADING_TAGS)
            == self._count(self.nodes[0], *HEADING_TAGS)
            > 0
        ):
            return True
        required_tags = ("h1", "p", "article") if node.tag == "header" else ("h1", "p")
        is_likely_content = has_most_text or not ARTICLE_NAMES.isdisjoint(
            {node.tag, *get_name_tokens(node)}
        )
        return is_likely_content and all(
            self._count(node, tag) for tag in required_tags
        )

    def _is_site_name(self, heading: Node) -> bool:
        links_to_homepage = any(
            child.attributes.get("href") == "/" for child in self._children(heading)
        )
        return (
            links_to_homepage
            and self.link_chars[heading.index] == self.chars[heading.index]
        )

    def _empty_headed_furniture(self) -> None:
        """Prune sections with a boilerplate heading such as "3 Comments", up to the next heading of equal or higher rank."""
        for parent in {
            heading.parent
            for heading in self._all(*HEADING_TAGS)
            if self._announces_furniture(heading)
        }:
            boilerplate_tag = ""
            for child in self._children(parent):
                if child.tag in HEADING_TAGS and (
                    not boilerplate_tag or child.tag <= boilerplate_tag
                ):
                    boilerplate_tag = (
                        child.tag if self._announces_furniture(child) else ""
                    )
                elif boilerplate_tag and self._count(child, "h1", "main"):
                    boilerplate_tag = ""
                child.emptied = child.emptied or bool(boilerplate_tag)

    def _announces_furniture(self, heading: Node) -> bool:
        if heading.tag == "h1" or heading.end - heading.index > _MAX_HEADING_NODES:
            return False
        return bool(
            BOILERPLATE_HEADINGS.fullmatch(
                "".join(node.text for node in self.walk(heading))
            )
        )

    def _empty(self, should_prune: Callable[[Node], bool]) -> None:
        """Prune the matching elements and recompute the counts for the remaining nodes."""
        self.shown, indices_by_tag = [], defaultdict(list)
        for node in self.walk(self.nodes[0]):
            node.emptied = node.emptied or bool(
                node.tag and node.parent and should_prune(node)
            )
            if not node.emptied:
                self.shown.append(node)
                indices_by_tag[node.tag].append(node.index)
        self.places = indices_by_tag
        self.with_paragraphs = {paragraph.parent for paragraph in self._all("p")}
        self.chars, self.tags, self.link_chars, self.links = (
            [0] * len(self.nodes) for _ in range(4)
        )
        for node in reversed(self.shown[1:]):
            idx = node.index
            parent_idx = node.parent.index
            is_link = node.tag == "a" and "href" in node.attributes
            self.chars[idx] += len(node.text.strip())
            if is_link:
                self.link_chars[idx] = self.chars[idx]
            self.chars[parent_idx] += self.chars[idx]
            self.tags[parent_idx] += self.tags[idx] + bool(node.tag)
            self.link_chars[parent_idx] += self.link_chars[idx]
            self.links[parent_idx] += self.links[idx] + is_link
