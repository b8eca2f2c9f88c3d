"""Main-text extraction by wrapper induction.

Pages from the same host share a template. Their trees are aligned by simple tree matching (Yang, 1991) and merged into
a wrapper, whose slots record the texts aligned with them. Text that is constant across the host's pages is treated as
template text. The main content comes from the variable slots in the region that contains the article.

Pages are parsed map-side, so only their text and structure are shuffled, and only once. Large hosts are split into
batches that each induce a wrapper, so every page is used for induction and no task holds a whole host in memory.
"""

import marshal
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import html_tree, ragged
from blotter.llm.frames import add_columns, batch_from_rows, text_or_empty

# A batch is emitted early when its compressed trees reach this size.
_BATCH_BYTES = 8 << 20
_BATCHES_PER_PART = 2
# The list of largest hosts is broadcast, so it is capped at N hosts. Any other host has less than 1/N of all pages.
_MAX_SPLIT_HOSTS = 100_000
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# An article can contain any number of these tags in any order, so such siblings share one slot. Large groups of
# siblings with the same label also share a slot.
_PROSE_TAGS = frozenset(
    "blockquote dl figure h2 h3 h4 h5 h6 li ol p pre table ul".split()
)
_PROSE, _TEXT = "#prose", "#text"
_MIN_LIST_ITEMS = 8

# Minimum support for template text: (number of distinct pages, fraction of pages with the same layout). The thresholds
# are higher inside an article, since different articles may quote the same lines.
_TEMPLATE_SUPPORT = (2, 0.6)
_TEMPLATE_SUPPORT_IN_ARTICLE = (4, 0.9)

# The score multiplier for body text next to a headline or in a section, the link density at which an element counts
# as a menu, and the maximum length of a comment's byline (author and date).
_ARTICLE_BONUS = 4
_MENU_LINK_DENSITY = 0.7
_MAX_BYLINE_CHARS = 60

_TREE_SCHEMA = pa.schema({"tree": pa.binary()})
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, pages_per_wrapper: int = 128) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. HTML that is null, empty or has no main text yields an empty string. Pages whose url has no host are
    grouped as one host. If a host has only one distinct page, extraction relies on that page's own markup. Duplicate
    rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
        F.xxhash64(
            F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
        ).alias("host"),
        F.xxhash64("page_id", "url", "html").alias("lot"),
    )
    part_count = F.ceil(F.count("*") / (_BATCHES_PER_PART * pages_per_wrapper)).alias(
        "parts"
    )
    large_hosts = (
        keyed_pages.groupBy("host")
        .agg(part_count)
        .where("parts > 1")
        .orderBy(F.desc("parts"), "host")
    )
    salted_pages = keyed_pages.join(
        F.broadcast(large_hosts.limit(_MAX_SPLIT_HOSTS)), "host", "left"
    )
    salted_pages = salted_pages.withColumn(
        "part", F.expr("pmod(lot, coalesce(parts, 1))")
    )
    trees = add_columns(salted_pages, F.col("html"), _TREE_SCHEMA, _parse_pages).drop(
        "html", "parts"
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in ragged.rebatch(batches, "tree", _BATCH_BYTES)
            for page in batch.to_pylist()
        )
        for _, part_pages in groupby(rows, itemgetter("host", "part")):
            yield from map(_extract_batch, _batch_pages(part_pages, pages_per_wrapper))

    sorted_trees = trees.repartition("host", "part").sortWithinPartitions(
        "host", "part", "lot"
    )
    texts = sorted_trees.mapInArrow(extract_partition, from_arrow_schema(_TEXT_SCHEMA))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(pages: pa.Array) -> list[list[bytes]]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        [
            compressor.compress(marshal.dumps(html_tree.parse(html), 2))
            for html in pages.to_pylist()
        ]
    ]


def _batch_pages(pages: Iterable[dict], batch_size: int) -> Iterator[list[dict]]:
    """Yield batches of ``batch_size`` pages.

    Any remainder is merged into the last batch, since a few pages are not enough to detect a template.
    """
    buffer, buffered_bytes = [], 0
    for page in pages:
        buffer.append(page)
        buffered_bytes += len(page["tree"])
        if len(buffer) == 2 * batch_size or (
            buffered_bytes >= 2 * _BATCH_BYTES and len(buffer) > 1
        ):
            yield buffer[: len(buffer) // 2]
            buffer = buffer[len(buffer) // 2 :]
            buffered_bytes = sum(len(page["tree"]) for page in buffer)
    yield buffer


def _extract_batch(pages: list[dict]) -> pa.RecordBatch:
    texts = extract(
        [marshal.loads(zstandard.decompress(page["tree"])) for page in pages]
    )
    return batch_from_rows(
        _TEXT_SCHEMA,
        [(page["page_id"], page["url"], text) for page, text in zip(pages, texts)],
    )


class _WrapperNode:
    """A slot in the wrapper. Counts the distinct pages that contain it, in total and per text."""

    def __init__(self, label: str):
        self.label, self.children = label, []
        self.pages, self.texts = 0, Counter()
        # Totals across all pages: the number of nodes assigned to this slot and the length of their body text.
        self.nodes, self.running_text = 0, 0


class _Node:
    """An element or text block in a page's tree."""

    def __init__(self, tree: html_tree.Tree, parent: "_Node | None" = None):
        name, content = tree
        is_text = isinstance(content, int)
        self.text, self.label = (name, _TEXT) if is_text else ("", name)
        self.tag = self.label.partition(".")[0]
        self.parent = parent
        self.in_article = self.tag == "article" or bool(parent and parent.in_article)
        self.children = [] if is_text else [_Node(child, self) for child in content]
        self.characters = len(self.text) + sum(
            child.characters for child in self.children
        )
        self.linked = (
            content if is_text else sum(child.linked for child in self.children)
        )
        is_layout_table = self.tag == "table" and any(
            node.tag in ("div", "h1", "p") for node in self.walk()
        )
        self.is_prose = is_text or (self.tag in _PROSE_TAGS and not is_layout_table)
        self.slot: _WrapperNode | None = None
        self.is_template = False
        # Set by `weigh`: the number of non-template, non-link characters, how many of those are in the node's own
        # paragraphs, and whether the subtree contains a non-template headline.
        self.weight = 0
        self.running_text = 0
        self.has_headline = False

    def walk(self) -> Iterator["_Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def blocks(self) -> list["_Node"]:
        return [node for node in self.walk() if node.text]

    def weigh(self) -> int:
        if self.text:
            self.weight = 0 if self.is_template else self.characters - self.linked
            return self.weight
        self.weight = sum(child.weigh() for child in self.children)
        # Repeated text-only elements with the same label also count as paragraphs.
        text_only_counts = Counter(
            child.label
            for child in self.children
            if all(grandchild.text for grandchild in child.children)
        )
        self.running_text = sum(
            child.weight
            for child in self.children
            if child.is_prose or text_only_counts[child.label] > 1
        )
        is_headline = self.tag == "h1" and not all(
            block.is_template for block in self.blocks()
        )
        self.has_headline = is_headline or any(
            child.has_headline for child in self.children
        )
        return self.weight


class _Shape(NamedTuple):
    """A group of siblings that share a slot, with the shapes of all their children."""

    label: str
    nodes: list[_Node]
    children: list["_Shape"]


def _build_shape(label: str, nodes: list[_Node]) -> _Shape:
    children = [child for node in nodes for child in node.children]
    label_counts = Counter(child.label for child in children)
    groups = defaultdict(list)
    for child_index, child in enumerate(children):
        group_label = (
            _PROSE if child.is_prose and child.label.endswith(".") else child.label
        )
        is_list = (
            group_label in (_PROSE, _TEXT)
            or len(nodes) > 1
            or label_counts[child.label] >= _MIN_LIST_ITEMS
        )
        groups[group_label, None if is_list else child_index].append(child)
    return _Shape(
        label,
        nodes,
        [
            _build_shape(group_label, group)
            for (group_label, _), group in groups.items()
        ],
    )


def _match_trees(shape: _Shape, slot: _WrapperNode) -> tuple[int, dict]:
    """Find the maximum matching that preserves labels, parents and sibling order (simple tree matching).

    Identical text adds to the score, which breaks ties between siblings with the same label. Returns the score and,
    for each matched child of ``shape``, its slot index and the matches in its subtree.
    """
    slot_labels = {child.label for child in slot.children}
    # best[n] holds the score and a linked list of matches between the children processed so far and the first n slots.
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(slot.children) + 1)
    for child_index, child in enumerate(shape.children):
        if child.label not in slot_labels:
            continue
        previous, best = best, best[:1]
        for slot_index, candidate in enumerate(slot.children):
            choice = (
                best[-1]
                if best[-1][0] > previous[slot_index + 1][0]
                else previous[slot_index + 1]
            )
            if candidate.label == child.label:
                score, child_matches = _match_trees(child, candidate)
                if previous[slot_index][0] + score > choice[0]:
                    choice = previous[slot_index][0] + score, (
                        child_index,
                        (slot_index, child_matches),
                        previous[slot_index][1],
                    )
            best.append(choice)
    (score, backpointer), matches = best[-1], {}
    while backpointer:
        child_index, matches[child_index], backpointer = backpointer
    return 1 + score + any(node.text in slot.texts for node in shape.nodes), matches


def _merge(shape: _Shape, slot: _WrapperNode, matches: dict, counts: bool) -> None:
    """Assign the nodes of ``shape`` to their matched slots, creating new slots for unmatched nodes."""
    for node in shape.nodes:
        node.slot = slot
    if counts:
        slot.pages += 1
        slot.texts.update({node.text for node in shape.nodes if node.text})
    merged, next_index = [], 0
    for child_index, child in enumerate(shape.children):
        slot_index, child_matches = matches.get(child_index, (None, {}))
        if slot_index is None:
            merged.append(_WrapperNode(child.label))
        else:
            merged += slot.children[next_index : (next_index := slot_index + 1)]
        _merge(child, merged[-1], child_matches, counts)
    slot.children = merged + slot.children[next_index:]


def extract(trees: list[html_tree.Tree]) -> list[str]:
    """Induce one wrapper from the ``trees`` of a host's pages, and return the main text of each."""
    pages = [_Node(tree) for tree in trees]
    wrapper = _WrapperNode("body.")
    seen_keys = set()
    for page in pages:
        # Count duplicate articles once, or the article itself would be classified as template text.
        headline = next(
            (node for node in page.walk() if node.tag == "h1" and node.in_article), page
        )
        dedup_key = tuple(block.text for block in headline.blocks())
        shape = _build_shape(page.label, [page])
        _merge(
            shape,
            wrapper,
            _match_trees(shape, wrapper)[1],
            counts=dedup_key not in seen_keys,
        )
        seen_keys.add(dedup_key)
    for page in pages:
        _mark_template(page)
        for node in page.walk():
            node.slot.nodes += 1
            node.slot.running_text += node.running_text
    return ["\n".join(_iter_content_text(_find_main_regions(page))) for page in pages]


def _mark_template(page: _Node) -> None:
    blocks_by_slot = defaultdict(list)
    for block in page.blocks():
        blocks_by_slot[block.slot].append(block)
    if not blocks_by_slot:
        return
    similar_page_count = max(
        blocks_by_slot, key=lambda slot: _count_characters(blocks_by_slot[slot])
    ).pages

    def find_template_blocks(
        blocks: list[_Node], pages: int, min_fraction: float
    ) -> list[_Node]:
        return [
            block
            for block in blocks
            if block.slot.texts[block.text]
            >= max(pages, min_fraction * similar_page_count)
        ]

    near_duplicates = set()
    for blocks in blocks_by_slot.values():
        template_blocks = find_template_blocks(blocks, *_TEMPLATE_SUPPORT)
        if blocks[0].in_article or len(template_blocks) < len(blocks):
            template_blocks = find_template_blocks(
                blocks, *_TEMPLATE_SUPPORT_IN_ARTICLE
            )
        if 1 < len(template_blocks) < len(blocks) and 2 * _count_characters(
            template_blocks
        ) > _count_characters(blocks):
            # A slot whose text varies only slightly holds near-duplicate content, not template text.
            near_duplicates.add(blocks[0])
        else:
            for block in template_blocks:
                block.is_template = True
    # Keep a headline next to near-duplicate text, since it belongs to the same content.
    for container in page.walk() if near_duplicates else ():
        if any(
            near_duplicates.intersection(child.children) for child in container.children
        ):
            for block in (
                block
                for child in container.children
                if child.tag == "h1"
                for block in child.blocks()
            ):
                block.is_template = False
    if not page.weigh() and similar_page_count < _TEMPLATE_SUPPORT_IN_ARTICLE[0]:
        # Also treat a small group of pages that differ only in their links as duplicates.
        for block in page.blocks():
            block.is_template = False
        page.weigh()


def _count_characters(blocks: list[_Node]) -> int:
    return sum(block.characters for block in blocks)


def _find_main_regions(page: _Node) -> list[_Node]:
    """Find the main ``<article>`` elements, falling back to the regions with the most non-template text."""
    articles = [
        (node, parent)
        for parent in page.walk()
        for node in parent.children
        if node.tag == "article"
    ]
    if articles:
        best, parent = max(
            articles, key=lambda pair: (pair[0].has_headline, pair[0].weight)
        )
        similar_articles = [
            node
            for node in parent.children
            if (node.label, node.has_headline) == (best.label, best.has_headline)
        ]
        if best.has_headline or 4 * sum(
            node.weight for node in similar_articles
        ) >= page.weight * (1 + 2 * page.has_headline):
            return similar_articles
    main_elements = [node for node in page.walk() if node.tag == "main"]
    return _find_prose_regions(
        max(main_elements, key=lambda node: node.weight, default=page)
    )


def _find_prose_regions(root: _Node) -> list[_Node]:
    """Find the container with the most body text, on this page and across the host, and its related elements."""

    def score_container(container: _Node) -> float:
        mean_text_length = container.slot.running_text / container.slot.nodes
        is_article_like = container.tag == "section" or any(
            child.tag == "h1" for child in container.children
        )
        return (container.running_text + mean_text_length) * (
            _ARTICLE_BONUS if is_article_like else 1
        )

    candidates = (
        node
        for node in root.walk()
        if node.weight and not node.is_prose and node.tag != "h1"
    )
    container = max(candidates, key=score_container, default=root)
    regions = [container]
    # Walk up until the headline is included, since the article may continue in similar siblings and nearby paragraphs.
    while container is not root and not container.has_headline:
        related = [
            node
            for node in container.parent.children
            if node.is_prose or node.has_headline or node.label == container.label
        ]
        sibling_weight = sum(node.weight for node in related if node is not container)
        is_generic = container.label in ("div.", "td.", "tr.") and not any(
            node.is_prose and node.weight for node in related
        )
        if (
            not root.has_headline
            and is_generic
            and 0 < 2 * sibling_weight < container.weight
        ):
            break
        regions = [
            region
            for node in related
            for region in (regions if node is container else [node])
        ]
        container = container.parent
    return regions


def _is_comment_thread(container: _Node) -> bool:
    """Detect reader comments: similar items after the last paragraph, each with a short byline and a body."""
    items = [child for child in container.children if not child.is_prose]
    if (
        container.is_prose
        or not items
        or len({item.label for item in items}) > 1
        or items[0].slot.nodes < 2
    ):
        return False
    siblings = container.parent.children if container.parent else [container]
    last_paragraph_index = next(
        (i for i in reversed(range(len(siblings))) if siblings[i].tag == "p"), None
    )
    if last_paragraph_index is None or container not in siblings[last_paragraph_index:]:
        return False
    is_comment_like = (
        item.tag == "article"
        or (item.children[1:] and item.children[0].characters <= _MAX_BYLINE_CHARS)
        for item in items
    )
    return all(is_comment_like) and not any(
        item.children[0].tag in ("h1", "h2", "h3") for item in items
    )


def _iter_content_text(nodes: list[_Node]) -> Iterator[str]:
    """Yield the non-template text under ``nodes``, skipping reader comments and, outside ``<article>``, link menus."""
    for node in nodes:
        tags = {node.tag, node.parent and node.parent.tag}
        allow_links = (
            node.in_article
            or node.has_headline
            or tags & (html_tree.HEADINGS | {"p", None})
        )
        if (
            allow_links or node.linked < _MENU_LINK_DENSITY * node.characters
        ) and not _is_comment_thread(node):
            if node.text and not node.is_template:
                yield node.text
            yield from _iter_content_text(node.children)
