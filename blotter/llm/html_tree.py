"""Parse an HTML page into a tree of block elements, removing anything its markup identifies as boilerplate.

Trees are plain tuples so that they can be serialized for a shuffle. An element is ``(label, children)``, where the
label is the tag and its first class. A text block is ``(text, number of characters inside links)``.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

Tree = tuple[str, list | int]

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements, grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# For elements with optional end tags: start tag -> (open tags it implicitly closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Tags, ARIA roles, and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist disqus replies respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as has-sidebar and tag-cookies describe an element's context or topic, so they do not mark boilerplate.
_DESCRIPTIVE_CLASS = re.compile(
    r"(has|no|with|without|tag|category)[-_]|(article|entry|post|story)[-_]+header",
    re.I,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[a-zA-Z]*\d+[a-zA-Z][a-zA-Z\d]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# As in browsers, elements nested deeper than this are flattened into their ancestor.
_MAX_DEPTH = 100


@dataclass
class _Element:
    tag: str
    label: str = ""
    marks: frozenset[str] = frozenset()
    # Child elements, text fragments as (text, in_link), and None for block boundaries.
    children: list = field(default_factory=list)
    characters: int = 0
    landmarks: set[str] = field(default_factory=set)

    def is_furniture(self, page_characters: int) -> bool:
        """Return whether the element is marked as boilerplate and is not just a layout wrapper around the article."""
        if not self.marks or "main" in self.landmarks:
            return False
        if (
            self.tag == "article"
            and "h1" in self.landmarks
            and not self.marks & _COMMENT_WORDS
        ):
            return False
        wraps_headline = "h1" in self.landmarks and self.tag not in _BOILERPLATE_TAGS
        wraps_article = (
            "article" in self.landmarks
            and self.tag != "aside"
            and not self.marks & _COMMENT_WORDS
        )
        return not (
            (wraps_headline or wraps_article) and 2 * self.characters > page_characters
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [_Element("body")]
        self.open = Counter()
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(
                HEADINGS | {"p"} if tag in HEADINGS or tag == "p" else {"p"},
                _BLOCK_TAGS,
            )
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        parent = self.stack[-1]
        if tag in ("br", "hr"):
            # A single line break counts as whitespace; two in a row end a paragraph.
            parent.children.append(
                None if tag == "hr" or self.after_break else (" ", False)
            )
        self.after_break = tag == "br"
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = {name: value or "" for name, value in attrs}
        is_ignored = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        markers = self._marks(tag, attributes)
        if not (
            tag in _BLOCK_TAGS or tag == "a" or is_ignored or markers or self.open[tag]
        ):
            return
        semantic_tag = (
            attributes["role"] if attributes.get("role") in ("main", "article") else tag
        )
        first_class = re.sub(
            r"\d+", "", "".join(attributes.get("class", "").split()[:1])
        )
        element = _Element(
            tag, "" if is_ignored else f"{semantic_tag}.{first_class}", markers
        )
        if semantic_tag in ("main", "h1") or (
            semantic_tag == "article" and not markers
        ):
            element.landmarks.add(semantic_tag)
        if len(self.stack) < _MAX_DEPTH and not is_ignored:
            parent.children.append(element)
        elif not (is_ignored or markers):
            element.children = parent.children
            element.children += [None] * (tag in _BLOCK_TAGS)
        self.stack.append(element)
        self.open[tag] += 1

    def _marks(self, tag: str, attributes: dict[str, str]) -> frozenset[str]:
        markers = {tag} & (_BOILERPLATE_TAGS | {"form"})
        in_content = self.open["article"] or self.open["main"]
        # Avoid false positives: classes in code blocks are for syntax highlighting, and content ids come from headings.
        if attributes and not (self.open["pre"] or tag in HEADINGS):
            names = [
                name
                for name in attributes.get("class", "").split()
                if not _DESCRIPTIVE_CLASS.match(name)
            ]
            element_id = attributes.get("id", "")
            names += [element_id] * (
                not in_content
                or element_id.rstrip("-_0123456789").isalpha()
                or "comment" in element_id
            )
            words = _NAME_WORD.findall(_GENERATED_NAME.sub("", " ".join(names)))
            markers |= _BOILERPLATE_WORDS.intersection(
                map(str.lower, words)
            ) | _BOILERPLATE_ROLES & {attributes.get("role")}
        return frozenset(markers - {"header"} if self.open["article"] else markers)

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        for element in self.stack[:-_MAX_DEPTH:-1]:
            if element.tag in tags_to_close:
                return self.handle_endtag(element.tag)
            if element.tag in boundary_tags or element.tag in _IGNORED_TAGS:
                return None

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "p":
            self.stack[-1].children.append(None)

    def _pop(self) -> _Element:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        element.children += [None] * (element.tag in _BLOCK_TAGS)
        if element.label:
            self.stack[-1].characters += element.characters
            self.stack[-1].landmarks |= element.landmarks
        return element

    def handle_data(self, data: str) -> None:
        self.stack[-1].children.append((data, self.open["a"] > 0))
        self.stack[-1].characters += len(data.strip())
        self.after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(start)

    def finish(self) -> _Element:
        self.close()
        while len(self.stack) > 1:
            self._pop()
        return self.stack[0]


def parse(html: str) -> Tree:
    """Parse ``html`` into a block tree, tolerating malformed markup. Elements without text are omitted."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    root = builder.finish()
    return "body.", _extract_blocks(root, root.characters)


def _extract_blocks(element: _Element, page_characters: int) -> list[Tree]:
    children = []
    for is_text, group in groupby(
        _flatten_children(element, page_characters),
        lambda item: isinstance(item, tuple),
    ):
        if is_text:
            fragments = list(group)
            if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
                children.append(
                    (
                        text,
                        min(
                            len(text),
                            sum(
                                len(fragment.strip())
                                for fragment, in_link in fragments
                                if in_link
                            ),
                        ),
                    )
                )
        else:
            children += [
                (child.label, blocks)
                for child in group
                if child and (blocks := _extract_blocks(child, page_characters))
            ]
    return children


def _flatten_children(element: _Element, page_characters: int) -> Iterator:
    """Yield the children of ``element``, removing boilerplate and replacing inline elements with their contents."""
    for child in element.children:
        if not isinstance(child, _Element):
            yield child
        elif child.is_furniture(page_characters):
            yield None if child.tag in _BLOCK_TAGS else (" ", False)
        elif child.tag in _BLOCK_TAGS:
            yield child
        else:
            yield from _flatten_children(child, page_characters)
