"""Parse an HTML page into text blocks in nested containers, and score the containers.

Malformed markup is parsed on a best-effort basis: unmatched end tags are ignored, and unclosed
elements are closed with their parent or at the end of the page.
"""

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Set
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
             (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"\d[a-z]", re.IGNORECASE)

# Text structure tags, page layout tags, and tags that never contain article content.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address".split()
)
_LAYOUT_TAGS = frozenset(
    "div main article section header form fieldset center details summary table tr td th".split()
)
_EXCLUDED_TAGS = frozenset(
    "nav aside footer menu dialog button select label audio video".split()
)

# Open elements implicitly closed by each start tag. Any block-level element also closes a <p>.
_IMPLICITLY_CLOSED_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Words in a class, id or role that may indicate boilerplate, but also an article topic or section.
_AMBIGUOUS_WORDS = frozenset(
    """skip foot copyright legal side rail recommended popular trending social tags meta consent
    alert modal overlay search responses discussion""".split()
)
# Generic words that only describe an element's position or layout role.
_LAYOUT_WORDS = frozenset(
    """area article bar block bottom box buttons container entry inline left links list main page
    post posts right section site slot text top unit wrap wrapper""".split()
)
# Words in a class, id or role, and leading captions, that indicate boilerplate.
_BOILERPLATE_WORDS = _AMBIGUOUS_WORDS | frozenset(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar
    header masthead footer contentinfo disclaimer sidebar aside complementary widget related teaser
    share sharing byline cookie cookies gdpr notice popup dialog paywall
    newsletter subscribe signup login form
    comment comments commentlist reply replies respond disqus""".split()
)
_BOILERPLATE_CAPTION = re.compile(
    r"[\d\W]*((reader )?comments?|replies|leave a (reply|comment)|advertisement|sponsored)[\d\W]*",
    re.IGNORECASE,
)
# Class name prefixes that describe page state rather than the element itself.
_STATE_WORDS = frozenset("has with no is tag category".split())

# Score fraction inherited from a multi-block layout child, and the multiplier for a headline.
_INHERITED_SHARE = 0.4
_HEADLINE_BONUS = 3

# Score multiplier for text inside an element whose name may or may not indicate boilerplate.
_AMBIGUOUS_SHARE = 0.1
_SHORT_TEXT = 120


@dataclass(eq=False, slots=True)
class Container:
    """An HTML element spanning the blocks from ``first`` to ``end`` (exclusive).

    ``steps`` holds two selectors: an exact one (tag, id and classes) and a generalized one that
    omits names containing digits, which often vary between pages. ``paths`` holds the hash of the
    root-to-element path for each. ``marks`` are the boilerplate keywords in the element's names,
    ``hints`` are ambiguous keyword matches, and ``anchor`` holds the words found only in its id.
    """

    tag: str
    parent: "Container | None"
    first: int
    steps: tuple[str, str]
    paths: tuple[int, ...] = (0, 0)
    end: int = 0
    marks: Set[str] = frozenset()
    hints: Set[str] = frozenset()
    anchor: Set[str] = frozenset()
    in_article: bool = False
    in_text: bool = False
    is_doubted: bool = False
    is_link_list: bool = False
    is_barred: bool = False
    is_dropped: bool = False
    has_lead: bool = False
    prose: int = 0
    linked: int = 0
    score: float = 0.0

    def spelled_path(self, level: int = -1) -> str:
        selectors, container = [], self
        while container:
            selectors.append(container.steps[level])
            container = container.parent
        return ">".join(reversed(selectors))


class Block(NamedTuple):
    """A run of inline text. ``linked`` is the number of characters inside links."""

    container: Container
    text: str
    linked: int


class Page:
    """A parsed page with its scored ``containers`` in document order.

    A container and its descendants are dropped if its tag, name or caption indicates boilerplate,
    if it is a menu, or if its path is in ``template_paths``. Within body text, an ambiguous name
    only lowers the score, and a link list is dropped only if it matches the host's template.
    """

    def __init__(self, html: str, template_paths: Iterable[int] = ()):
        self.containers, blocks = _parse_html(html)
        self._titled = _find_title_heading(html, blocks)
        self._weigh_names(blocks)
        self._drop_furniture(blocks, set(template_paths))
        self._kept = [block for block in blocks if not block.container.is_dropped]
        is_kept = (not block.container.is_dropped for block in blocks)
        self._kept_before = list(itertools.accumulate(is_kept, initial=0))
        self._score()

    def lines(self, container: Container) -> list[str]:
        """Return the text of each retained block in ``container``."""
        return [block.text for block in self._kept[slice(*self._bounds(container))]]

    def headline_before(self, container: Container) -> list[str]:
        """Return the headline just before ``container``, if any, unless it starts with its own."""
        start, _ = self._bounds(container)
        preceding = self._kept[max(start - 2, 0) : start]
        return (
            [] if self._has_headline(container) else self._headline(reversed(preceding))
        )

    def _bounds(self, container: Container) -> tuple[int, int]:
        return self._kept_before[container.first], self._kept_before[container.end]

    def _has_headline(self, container: Container) -> bool:
        start, end = self._bounds(container)
        return bool(self._headline(self._kept[start : min(start + 3, end)]))

    def _headline(self, blocks: Iterable[Block]) -> list[str]:
        """Find the title heading (any h1 if the page has none), stopping at the first long block."""
        for block in blocks:
            if (
                block is self._titled
                or not self._titled
                and block.container.tag == "h1"
            ):
                return [block.text]
            if len(block.text) > _SHORT_TEXT:
                break
        return []

    def _weigh_names(self, blocks: list[Block]) -> None:
        """Promote ``hints`` to ``marks`` outside body text, on threads and on standalone lines."""
        root, *descendants = self.containers
        text_parents, post_counts = set(), Counter()
        for child in descendants:
            parent = child.parent
            child.in_text = (
                parent.in_article or parent in text_parents and parent is not root
            )
            child.in_text |= parent.in_text and parent.tag in ("section", *_TEXT_TAGS)
            if child.tag == "p" or child.tag in _HEADINGS:
                text_parents.add(parent)
            elif child.tag in ("div", "li") and child.end - child.first > 1:
                post_counts[parent, child.steps[1]] += (
                    blocks[child.first].container.tag not in _HEADINGS
                )
        threads = {parent for (parent, _), count in post_counts.items() if count > 1}
        for child in descendants:
            if (child.marks or child.hints) and child.first < child.end:
                first_block = blocks[child.first]
                is_bare = (
                    child.end - child.first == 1
                    and first_block.container.tag in _LAYOUT_TAGS
                )
                is_line = (
                    is_bare
                    and len(first_block.text) < _SHORT_TEXT
                    and child.tag != "section"
                )
                if not child.in_text or child in threads or is_line:
                    child.marks, child.hints = child.marks | child.hints, frozenset()
                elif first_block.container.tag in _HEADINGS:
                    child.marks -= child.anchor & set(_split_name(first_block.text))

    def _drop_furniture(self, blocks: list[Block], template_paths: set[int]) -> None:
        root, *descendants = self.containers
        for block in blocks:
            block.container.prose += len(block.text) - block.linked
            block.container.linked += block.linked
            block.container.has_lead |= block is self._titled
        for child in reversed(descendants):
            if child.tag in _LAYOUT_TAGS and child.first < child.end:
                first_block = blocks[child.first]
                if len(
                    first_block.text
                ) < _SHORT_TEXT and _BOILERPLATE_CAPTION.fullmatch(first_block.text):
                    child.marks |= {"caption"}
                if child.in_article or first_block is self._titled:
                    child.marks -= {"header"}
            if not child.is_barred and (child.has_lead or not child.marks):
                child.parent.prose += child.prose
                child.parent.linked += child.linked
                child.parent.has_lead |= child.has_lead
        for child in descendants:
            # A form or a "sidebar-layout" element can wrap the whole page.
            wraps_page = child.has_lead and child.prose > max(
                root.prose / 2, _SHORT_TEXT
            )
            may_be_menu = child.tag in _LAYOUT_TAGS or child.tag in ("ul", "ol")
            is_menu = (
                may_be_menu and not child.has_lead and child.prose < child.linked / 2
            )
            may_be_references = child.in_text and child.tag in ("ul", "ol", "section")
            if is_menu and may_be_references and not child.hints:
                is_menu, child.is_link_list = False, True
                child.steps = tuple(f"{selector}:links" for selector in child.steps)
                child.paths = tuple(zlib.crc32(b":links", path) for path in child.paths)
            child.is_doubted = not child.has_lead and (
                child.parent.is_doubted or bool(child.hints)
            )
            child.is_dropped = (
                child.parent.is_dropped
                or child.is_barred
                or bool(child.marks and not wraps_page)
                or (is_menu and child.prose < _SHORT_TEXT)
                or not template_paths.isdisjoint(child.paths)
            )

    def _score(self) -> None:
        """Score containers by non-link text length, discounted beyond the nearest layout element.

        The headline bonus propagates to ancestors only until one spans several paragraphs.
        """
        for block in self._kept:
            weight = _AMBIGUOUS_SHARE if block.container.is_doubted else 1
            block.container.score += weight * (len(block.text) - block.linked)
        article_ancestors: set[Container | None] = set()
        for child in reversed(self.containers):
            start, end = self._bounds(child)
            if parent := child.parent:
                is_text = child.tag in _TEXT_TAGS or parent.in_article
                is_paragraph = (
                    end - start == 1 and child.steps[0] == "div" and parent.parent
                )
                parent.score += child.score * (
                    1 if is_text or is_paragraph else _INHERITED_SHARE
                )
            if child.tag in _TEXT_TAGS or not child.score:
                child.score = 0.0
            elif child.tag != "article" and child in article_ancestors:
                article_ancestors.add(parent)
            elif (
                child.tag == "article"
                or self._has_headline(child)
                or self.headline_before(child)
            ):
                if end - start > 2 and child.score > 2 * _SHORT_TEXT:
                    article_ancestors.add(parent)
                child.score *= _HEADLINE_BONUS


def _find_title_heading(html: str, blocks: list[Block]) -> Block | None:
    """Find the heading matching most of the title, which may be truncated or include a site name."""
    match = _TITLE.search(html)
    if not (title := match and " ".join(unescape(match[1]).split())):
        return None
    headings = (block for block in blocks if block.container.tag in ("h1", "h2", "h3"))
    candidates = (h for h in headings if h.text.startswith(title) or h.text in title)
    return next(
        (heading for heading in candidates if 2 * len(heading.text) > len(title)), None
    )


def _parse_html(html: str) -> tuple[list[Container], list[Block]]:
    containers, blocks = [Container("body", None, 0, ("body", "body"))], []
    stack, open_tags, fragments, link_chars, in_link = (
        containers[:],
        Counter(),
        [],
        0,
        False,
    )

    def flush_block() -> None:
        nonlocal link_chars
        if fragments and (text := " ".join("".join(fragments).split())):
            blocks.append(Block(stack[-1], text, min(link_chars, len(text))))
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        closed = stack.pop()
        closed.end = len(blocks)
        open_tags[closed.tag] -= 1
        return closed.tag

    # The split yields repeating groups of five: a text run, then the four markup capture groups.
    parts, skipped_tag = iter([*_MARKUP.split(html), None, None, None, None]), None
    for text, _, is_end, tag, attributes in zip(*[parts] * 5):
        if text and not skipped_tag:
            fragments.append(unescape(text))
            link_chars += in_link * len(fragments[-1].strip())
        tag = tag and tag.lower()
        if tag in _TEXT_TAGS or tag in _LAYOUT_TAGS or tag in _EXCLUDED_TAGS:
            flush_block()
            skipped_tag, in_link = None, in_link and not is_end
            if not is_end:
                while stack[-1].tag in (
                    "p",
                    *_IMPLICITLY_CLOSED_TAGS.get(tag, "").split(),
                ):
                    close_element()
                stack.append(_build_container(tag, attributes, stack[-1], len(blocks)))
                containers.append(stack[-1])
                open_tags[tag] += 1
            while is_end and open_tags[tag] and close_element() != tag:
                pass
        elif tag in ("br", "hr"):
            flush_block()
        elif tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        elif is_end:
            skipped_tag = None if tag == skipped_tag else skipped_tag
        elif attributes and not skipped_tag and tag in ("span", "ins", "small"):
            inline = _build_container(tag, attributes, stack[-1], len(blocks))
            skipped_tag = (
                tag
                if (inline.is_barred or inline.marks) and not open_tags["pre"]
                else None
            )
    flush_block()
    while stack:
        close_element()
    return containers, blocks


def _build_container(
    tag: str, raw_attributes: str, parent: Container, first: int
) -> Container:
    container = Container(
        tag, parent, first, (tag, tag), is_barred=tag in _EXCLUDED_TAGS
    )
    # Treat a nested <article> as a reply to the enclosing one.
    words = {"reply" if tag == "article" and parent.in_article else tag}
    if raw_attributes:
        matches = _ATTRIBUTE.findall(raw_attributes)
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        ids, classes, roles = (
            attributes.get(key, "").split() for key in ("id", "class", "role")
        )
        names = [
            *(f"#{name}" for name in ids),
            *(f".{name}" for name in sorted(classes)),
        ]
        stable_names = itertools.filterfalse(re.compile(r"\d").search, names)
        container.steps = "".join([tag, *names]), "".join([tag, *stable_names])
        id_words = _tokenize_semantic_names(ids)
        class_words = _tokenize_semantic_names(classes + roles)
        # Ids, and classes on text elements, are often derived from the topic, e.g. "side-effects".
        words.update(
            *(
                class_words
                if tag in _LAYOUT_TAGS
                else filter(_has_only_generic_words, class_words)
            )
        )
        if tag not in _HEADINGS:
            container.anchor = set().union(*id_words).difference(*class_words)
            words.update(*filter(_has_only_generic_words, id_words))
        if tag in _LAYOUT_TAGS or tag in ("ul", "ol"):
            container.hints = set().union(*id_words, *class_words) & _BOILERPLATE_WORDS
        style = attributes.get("style", "").replace(" ", "").lower()
        container.is_barred |= "hidden" in attributes or "display:none" in style
    selectors = (f">{selector}".encode() for selector in container.steps)
    container.paths = tuple(map(zlib.crc32, selectors, parent.paths))
    container.marks = (words & _BOILERPLATE_WORDS) - _AMBIGUOUS_WORDS
    container.has_lead = tag in ("h1", "main")
    container.in_article = parent.in_article or tag == "article"
    return container


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _tokenize_semantic_names(names: list[str]) -> list[list[str]]:
    """Split each name into words, skipping auto-generated and page-state names."""
    tokenized = map(_split_name, itertools.filterfalse(_GENERATED_NAME.search, names))
    return [words for words in tokenized if _STATE_WORDS.isdisjoint(words[:1])]


def _has_only_generic_words(words: list[str]) -> bool:
    return all(word in _BOILERPLATE_WORDS or word in _LAYOUT_WORDS for word in words)
