"""Parse a web page into text blocks inside nested containers, each identified by a normalized DOM path."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import xxhash

# HTML tags, grouped by their role in text extraction.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BLOCK_TAGS = _HEADING_TAGS.union(
    _CONTAINER_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
    "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split(),
)
# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that indicate boilerplate, and modifiers that cancel the hint (as in "has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Unterminated markup matches to the end of the page, so the scan never backtracks.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    rf"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Word boundaries in camelCase names like "cookieBanner". Generated names change case too often to match.
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")

# Text has full weight in its own container, and decays by this factor for each enclosing container.
_DECAY = 0.6
_SEMANTIC_BONUS = 3.0
# A container with a headline and this much non-link text counts as an article, regardless of its name.
_ARTICLE_CHARS = 300
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the range of text fragments it contains. ``furniture`` flags it as boilerplate."""

    tag: str
    path: int
    parent: "Element | None"
    first: int
    end: int = 0
    furniture: bool = False
    has_headline: bool = False
    unnamed_children: int = 0
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    score: float = 0.0


class Outline:
    """The parsed elements and text of a page. Accepts any string and parses it in linear time.

    A path is the hash of the tags and classes from the root to an element. It omits inline elements and
    long numbers, so it is stable across pages that share a template. Divs, table rows and table cells
    without a class or id are distinguished by position.
    """

    def __init__(self, html: str):
        self._pieces: list[tuple[str | None, Element]] = []
        self._open = [Element("body", 0, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._elements = list(self._open)
        self._landmarks: set[str] = set()
        parts = _MARKUP_PATTERN.split(html)
        self._text(parts[0].removeprefix("\ufeff"))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._text(text)
        while self._open:
            self._close()
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture

    def containers(self) -> dict[int, float]:
        """Return the content score of each non-boilerplate container path.

        The score is the amount of non-link text, weighted towards less deeply nested text and
        the semantic ``article`` and ``main`` elements.
        """
        scores: dict[int, float] = {}
        for element in self._elements:
            if element.tag in _CONTAINER_TAGS and not element.furniture:
                bonus = _SEMANTIC_BONUS if element.tag in ("article", "main") else 1.0
                scores[element.path] = (
                    scores.get(element.path, 0.0) + bonus * element.score
                )
        return scores

    def best_path(self) -> int | None:
        """Return the main content path based on this page alone, or None if it has no non-boilerplate text.

        The highest-scoring container is expanded to its enclosing article element or, failing that, to its
        parent if the page's headline is in the parent but outside the container.
        """
        scores = self.containers()
        top_path = max(scores, key=scores.get)
        if not scores[top_path]:
            return None
        container = ancestor = next(
            element
            for element in self._elements
            if element.path == top_path and not element.furniture
        )
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor.path
        for candidate in (container, container.parent):
            if candidate and candidate.parent and candidate.has_headline:
                return candidate.path if candidate.path in scores else top_path
        return top_path

    def text_at(self, path: int | None) -> str:
        """Return the non-boilerplate text blocks of the containers at ``path``, separated by blank lines."""
        blocks: list[list[str]] = []
        for container in self._elements:
            if container.path == path and container.tag in _CONTAINER_TAGS:
                blocks.append([])
                for text, element in self._pieces[container.first : container.end]:
                    if text is None:
                        blocks.append([])
                    elif not element.furniture:
                        blocks[-1].append(_decode_entities(text))
        return "\n\n".join(
            filter(
                None, (" ".join("".join(block).split()) for block in blocks if block)
            )
        )

    def _text(self, text: str) -> None:
        element = self._open[-1]
        num_chars = len(text.strip())
        self._pieces.append((text, element))
        element.chars += num_chars
        if self._open_tags["a"]:
            element.link_chars += num_chars
        else:
            element.score += num_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open_tags["p"]:
                self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._pieces.append((None, self._open[-1]))
        elif tag == "br":
            self._text(" ")
        elif tag == "a":
            self._end("a")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        segment, is_boilerplate = _classify_element(tag, attributes)
        if (
            tag == "main" or (tag == "h1" and self._open_tags["article"])
        ) and tag not in self._landmarks:
            parent = self._main_text_begins(tag)
        if segment in ("div", "td", "tr"):
            parent.unnamed_children += 1
            segment += str(parent.unnamed_children)
        path = (
            xxhash.xxh3_64_intdigest(segment.encode(), parent.path) >> 1
            if tag in _BLOCK_TAGS
            else parent.path
        )
        element = Element(
            tag,
            path,
            parent,
            len(self._pieces),
            furniture=is_boilerplate,
            links=tag == "a",
        )
        element.has_headline = tag == "h1"
        self._open.append(element)
        self._elements.append(element)
        self._open_tags[tag] += 1

    def _main_text_begins(self, tag: str) -> Element:
        """Clear the boilerplate flag on the main content's wrappers and return the new element's parent.

        A headline is attached to its article, even if it is nested in a header with the byline.
        """
        self._landmarks.add(tag)
        wrapper = parent = next(
            e for e in reversed(self._open) if tag == "main" or e.tag == "article"
        )
        while wrapper and wrapper.tag not in ("aside", "footer", "nav", "template"):
            wrapper.furniture, wrapper = False, wrapper.parent
        return parent

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
            tag = self._open[-1].tag
        if self._open_tags[tag]:
            while self._close().tag != tag:
                continue
        elif tag == "p":
            self._pieces.append((None, self._open[-1]))

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self._pieces)
        if element.tag in _BLOCK_TAGS:
            self._pieces.append((None, element))
        if element.links >= _MENU_LINKS and element.tag in ("div", "ol", "ul"):
            element.furniture |= element.link_chars > _MENU_LINK_SHARE * element.chars
        if (
            element.has_headline
            and element.tag in _CONTAINER_TAGS
            and element.chars - element.link_chars >= _ARTICLE_CHARS
        ):
            element.furniture = False
        if (parent := element.parent) and not element.furniture:
            parent.has_headline |= element.has_headline
            parent.links += element.links
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.score += element.score * (
                _DECAY if element.tag in _CONTAINER_TAGS else 1.0
            )
        return element


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's path segment and whether it is boilerplate."""
    matches = _ATTRIBUTE_PATTERN.findall(
        _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attributes).lower()
    )
    attr_values = {name: "".join(value) for name, *value in reversed(matches)}

    def tokenize_names(*keys: str) -> dict[str, list[str]]:
        words_by_name = {
            name: re.findall("[a-z]+", name)
            for key in keys
            for name in attr_values.get(key, "").split()
        }
        return {
            name: words
            for name, words in words_by_name.items()
            if _MODIFIER_WORDS.isdisjoint(words)
        }

    # A heading's id is usually a slug of its text, so it says nothing about the element's purpose.
    hints = (
        tokenize_names("class", "role")
        if tag in _HEADING_TAGS
        else tokenize_names("class", "role", "id")
    )
    has_boilerplate_hint = tag != "main" and any(
        not _BOILERPLATE_WORDS.isdisjoint(words) for words in hints.values()
    )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    segment = ".".join(
        [
            tag,
            *sorted(
                {
                    re.sub("[0-9]{3,}", "", name)
                    for name in tokenize_names("class", "id")
                }
            ),
        ]
    )
    return segment, tag in _BOILERPLATE_TAGS or has_boilerplate_hint or is_hidden


def _decode_entities(text: str) -> str:
    # Truncate numeric references, since Python rejects very long integer strings. Eight digits already exceed the Unicode range.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    )
