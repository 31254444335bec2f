"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags by category: block-level, heading, void, invisible, boilerplate and landmark.
_BLOCK_TAGS = _name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul"""
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _name_set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_LANDMARK_TAGS = _name_set("article h1 main")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)

# Keywords in class names and ids that identify boilerplate or article content.
_ADVERT_WORDS = _name_set("ad ads advert advertisement adverts promo sponsor sponsored")
_BOILERPLATE_WORDS = _ADVERT_WORDS | _name_set(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer
    foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup related replies reply share sharing side sidebar signup social subscribe toolbar widget"""
)
_SITE_HEADER_NAME = re.compile(
    r"(global|site|top)?[-_]*header|top[-_]*bar", re.IGNORECASE
)
_ARTICLE_NAME = re.compile(
    r"article|story|(article|entry|main|post|story)[-_]*(body|content|text)",
    re.IGNORECASE,
)
# Modifier classes such as "has-sidebar" describe the layout or topic, not the element itself.
_MODIFIER = re.compile(r"(category|has|no|tag|with|without)[-_]")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(reader comments|comments|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntEnum):
    """A page region inferred from markup, ordered from least to most likely to be main content."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Container:
    """A DOM path of block tags and classes from the root, shared by elements with the same path."""

    def __init__(self) -> None:
        self.children: dict[tuple[str, str | None], Container] = defaultdict(Container)

    def with_descendants(self) -> list[Container]:
        """Return this container and all of its descendants."""
        containers = [self]
        for container in containers:
            containers += container.children.values()
        return containers


class Block(NamedTuple):
    """A whitespace-normalized run of text between block-level elements.

    ``tag`` is the enclosing block element's tag. ``parent`` and ``container`` are the index and
    DOM path of that element's parent.
    """

    text: str
    link_density: float
    region: Region
    tag: str
    parent: int
    container: Container

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADING_TAGS

    def continues(self, other: Block) -> bool:
        """Return whether both blocks have the same tag and parent."""
        return (self.tag, self.parent) == (other.tag, other.parent)


class _BlockElement(NamedTuple):
    """A block-level element."""

    tag: str
    number: int
    path: Container
    outer: _BlockElement | None


class _OpenElement(NamedTuple):
    """An entry on the open-element stack, with its innermost block-level element in ``box``."""

    tag: str
    number: int
    region: Region
    is_link: bool
    box: _BlockElement


class Page(NamedTuple):
    """A page's visible blocks in document order, and the indices of its article's wrappers."""

    blocks: list[Block]
    wrappers: frozenset[int]


def _region_by_name(name: str, tag: str, parent_region: Region) -> Region:
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    if _MODIFIER.match(name):
        return Region.UNMARKED
    if tag not in _BLOCK_TAGS:
        if words & _ADVERT_WORDS:
            return Region.UNSEEN
    elif (
        words & _BOILERPLATE_WORDS
        or parent_region < Region.MAIN
        and _SITE_HEADER_NAME.fullmatch(name)
    ):
        return Region.FURNITURE
    return Region.ARTICLE if _ARTICLE_NAME.fullmatch(name) else Region.UNMARKED


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: Region, use_name_hints: bool
) -> Region:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if tag in _INVISIBLE_TAGS or is_hidden:
        return Region.UNSEEN
    if parent_region <= Region.FURNITURE or tag in ("html", "body"):
        return parent_region
    role = attributes.get("role", "")
    if tag == "article" or role == "article":
        region = Region.ARTICLE
    else:
        region = Region.MAIN if "main" in (tag, role) else Region.UNMARKED
    # An article's own header contains its title. Some sites wrap the whole page in a form.
    is_exempt = (
        tag == "header"
        and parent_region == Region.ARTICLE
        or tag == "form"
        and not use_name_hints
    )
    if tag in _BOILERPLATE_TAGS and not is_exempt or role in _BOILERPLATE_ROLES:
        return Region.FURNITURE
    if use_name_hints and attributes:
        for name in " ".join(
            attributes.get(key, "") for key in _NAMING_ATTRIBUTES
        ).split():
            if (
                hinted_region := _region_by_name(name, tag, parent_region)
            ) < Region.UNMARKED:
                return hinted_region
            region = max(region, hinted_region)
    return max(parent_region, region)


class _BlockParser(HTMLParser):
    def __init__(self, excused: frozenset[int]) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.around_landmarks: dict[str, list[int]] = {}
        self._excused = excused
        self._open = [
            _OpenElement(
                "", 0, Region.UNMARKED, False, _BlockElement("", 0, Container(), None)
            )
        ]
        self._numbers = count(1)
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_characters = 0
        self._holder = self._open[0]
        self._article_has_begun = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open_tags.keys() & _INVISIBLE_TAGS:
            self.end_block()
            self._close("p")
        if (
            tag == "a"
            or tag in ("li", "td", "th", "dd", "dt")
            and self._open[-1].tag == tag
        ):
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        index = next(self._numbers)
        region = _classify_region(
            tag, attributes, parent.region, index not in self._excused
        )
        if tag == "article":
            # By HTML convention, an article nested in another article's text is a user comment.
            self._article_has_begun &= tag in self._open_tags
            region = (
                min(region, Region.FURNITURE) if self._article_has_begun else region
            )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        block_element = parent.box
        if tag in _BLOCK_TAGS:
            block_element = _BlockElement(
                tag,
                index,
                block_element.path.children[tag, attributes.get("class")],
                block_element,
            )
        self._open.append(_OpenElement(tag, index, region, is_link, block_element))
        self._open_tags[tag] += 1
        if tag in _LANDMARK_TAGS and self._is_first_landmark(tag):
            self.around_landmarks[tag] = [element.number for element in self._open]

    def _is_first_landmark(self, tag: str) -> bool:
        """Check for a tag's first use, ignoring boilerplate and articles that follow the title."""
        if (
            tag in self.around_landmarks
            or tag == "article"
            and "h1" in self.around_landmarks
        ):
            return False
        return not self._open_tags.keys() & (_BOILERPLATE_TAGS - {"form"})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open_tags.keys() & _INVISIBLE_TAGS:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if not self._open_tags[closed_tag]:
                del self._open_tags[closed_tag]
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region != Region.UNSEEN:
            self._texts.append(data)
            self._holder = element
            if element.is_link:
                self._link_characters += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            region, block_element = self._holder.region, self._holder.box
            parent = block_element.outer or block_element
            if block_element.tag in _HEADING_TAGS and _COMMENTS_HEADING.fullmatch(text):
                region = Region.FURNITURE
                self._open = [
                    (
                        element._replace(region=region)
                        if element.box.number >= parent.number
                        else element
                    )
                    for element in self._open
                ]
            self._article_has_begun |= (
                region == Region.ARTICLE and block_element.tag == "p"
            )
            link_density = self._link_characters / len(text)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    region,
                    block_element.tag,
                    parent.number,
                    parent.path,
                )
            )
        self._texts, self._link_characters = [], 0


def split_blocks(html: str, excused: frozenset[int] = frozenset()) -> Page:
    """Parse HTML into visible text blocks in document order, decoding character references.

    Unclosed and unmatched tags are tolerated. Classes, ids and microdata are used to classify
    regions, except on elements whose indices are in ``excused``. The page's ``wrappers`` are the
    elements that contain its main content, title or first article.
    """
    parser = _BlockParser(excused)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return Page(parser.blocks, frozenset().union(*parser.around_landmarks.values()))
