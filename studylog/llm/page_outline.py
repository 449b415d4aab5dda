"""Parse a web page into text blocks and elements, and score each element as a content container."""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

PATH_SEPARATOR = "/"

# Standard HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article center div main td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS).union(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form header hgroup hr legend li menu nav ol p pre section summary table tbody tfoot th thead tr
    ul""".split()
)
_IMPLIED_TAGS = set("html head body".split())
_LINK_LIST_TAGS = set("div dl ol ul".split())

# Headings, captions, lists and tables are article content even if their text repeats across a site.
_STRUCTURAL_TAGS = _HEADING_TAGS | set("dl figcaption ol pre summary table ul".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLICIT_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate (`is_furniture`) is everything around an article. It is detected by tag, or by keyword
# in a class, id or role. Names with a modifier keyword describe the page and are ignored.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
_MODIFIER_KEYWORDS = set("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a container's score passed to its parent, so a wrapper wins only if it adds much text.
_SCORE_PROPAGATION_FACTOR = 0.75
_ARTICLE_BONUS = 3
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its path segment (``step``) and text statistics for its subtree."""

    tag: str
    step: str
    parent: "Element | None"
    is_furniture: bool = False
    is_article: bool = False
    n_links: int = 0
    link_chars: int = 0
    plain_chars: int = 0
    score: float = 0

    def path(self) -> str:
        """Return the path from the body. Each segment is a tag and its digit-free classes."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return PATH_SEPARATOR.join(reversed(segments))

    def merit(self) -> float:
        """Score how likely the element is to be the article, based on this page alone."""
        return self.score * (_ARTICLE_BONUS if self.is_article else 1)


class Line(NamedTuple):
    """The text of one block in an article."""

    text: str
    place: int | None
    """Path hash if a class or container marks it as an inset, else 0. None in `_STRUCTURAL_TAGS`."""


class OutlineParser:
    """A linear-time, non-recursive HTML parser that tolerates malformed markup."""

    def __init__(self, markup: str) -> None:
        self._elements = [Element("body", "body", None)]
        self._open = self._elements[:]
        self._n_open = Counter()
        self._pieces: list[tuple[int, Element, str]] = []
        self._wrappers: set[Element] = set()
        self._has_title = False
        self._block = pos = 0
        while match := _MARKUP.search(markup, pos):
            if match.start() > pos:
                self._add_text(markup[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END[tag].search(markup, pos).end()
                )
            else:
                self._start(tag, attributes)
        self._add_text(markup[pos:])
        self._add_up()

    def best_container(self) -> Element | None:
        """Return the top container by `merit` (innermost on ties), or None if there is no text."""
        containers = [
            e for e in self._elements if e.tag in _CONTAINER_TAGS or not e.parent
        ]
        best = max(reversed(containers), key=Element.merit)
        return best if best.score else None

    def containers_at(self, path: str) -> list[Element]:
        """Return the elements matching a path, or only the best if its last segment has no class."""
        segments = path.split(PATH_SEPARATOR)
        depths = {None: 0}
        for element in self._elements:
            depth = depths.get(element.parent, len(segments))
            if (
                depth < len(segments)
                and element.step == segments[depth]
                and not element.is_furniture
            ):
                depths[element] = depth + 1
        matches = [
            element for element, depth in depths.items() if depth == len(segments)
        ]
        return (
            matches
            if "." in segments[-1] or not matches
            else [max(matches, key=Element.merit)]
        )

    def text_of(
        self, containers: list[Element], boilerplate_hashes: Collection[int] = ()
    ) -> str:
        """Return the containers' text, excluding insets whose hash is in ``boilerplate_hashes``."""
        lines = self.lines_of(containers)
        excluded_path_hashes = {
            inset.place for inset in inserts(lines) if inset.mark in boilerplate_hashes
        }
        return "\n".join(
            line.text for line in lines if line.place not in excluded_path_hashes
        )

    def lines_of(self, containers: list[Element]) -> list[Line]:
        """Return the containers' non-empty text blocks in document order, excluding boilerplate."""
        path_hashes = dict.fromkeys(containers, 0)
        blocks = {}
        for element in self._elements:
            if element.parent in path_hashes and not element.is_furniture:
                path_hashes[element] = _inset_path_hash(
                    element, path_hashes[element.parent]
                )
        for block_id, element, text in self._pieces:
            if element in path_hashes:
                blocks.setdefault(block_id, (path_hashes[element], []))[1].append(text)
        lines = (
            Line(" ".join("".join(texts).split()), path_hash)
            for path_hash, texts in blocks.values()
        )
        return [line for line in lines if line.text]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        while self._open[-1].tag in _IMPLICIT_END_TAGS.get(tag, ()):
            self._end(self._open[-1].tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag == "a" and "href" not in attributes.lower():
            return
        segment, is_boilerplate, is_article = _classify_tag(tag, attributes)
        parent = self._open[-1]
        if tag == "h1" and self._awaits_title():
            # Keep the title as article content, even when it is nested in the article's header.
            parent = (
                parent.parent
                if parent.is_furniture and not parent.is_article
                else parent
            )
            self._has_title = True
            self._clear_wrappers(parent)
        elif tag == "main":
            self._clear_wrappers(parent)
        element = Element(
            tag, segment, parent, is_boilerplate, is_article, n_links=int(tag == "a")
        )
        self._elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
            tag = self._open[-1].tag
        if tag in _BLOCK_TAGS:
            self._block += 1
        while self._n_open[tag] and (tag in _BLOCK_TAGS or self._may_end_inline(tag)):
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _awaits_title(self) -> bool:
        """Return whether an h1 at this position would be the article title.

        Only the first article outside aside, footer and nav has one. Others are teasers or replies.
        """
        in_boilerplate = any(self._n_open[tag] for tag in ("aside", "footer", "nav"))
        return self._n_open["article"] > 0 and not (self._has_title or in_boilerplate)

    def _may_end_inline(self, tag: str) -> bool:
        """Return whether an inline end tag may close the current element.

        A misnested formatting end tag must leave its enclosing block open.
        """
        return (
            self._open[-1].tag not in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or tag == "a"
        )

    def _clear_wrappers(self, element: Element) -> None:
        """Clear the boilerplate flag on the main content's ancestors, regardless of their names."""
        while element and element not in self._wrappers:
            self._wrappers.add(element)
            element.is_furniture, element = False, element.parent

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        element = self._open[-1]
        self._pieces.append((self._block, element, text))
        if self._n_open["a"]:
            element.link_chars += len(text.strip())
        else:
            element.plain_chars += len(text.strip())

    def _add_up(self) -> None:
        """Score elements by text outside links and boilerplate, and detect menus by link density."""
        for element in self._elements:
            element.score = element.plain_chars
        for element in reversed(self._elements[1:]):
            if element.tag in _LINK_LIST_TAGS and element.n_links >= _MENU_MIN_LINKS:
                n_chars = element.link_chars + element.plain_chars
                element.is_furniture |= (
                    element.link_chars >= _MENU_LINK_DENSITY * n_chars
                )
            if not element.is_furniture:
                parent = element.parent
                parent.n_links += element.n_links
                parent.link_chars += element.link_chars
                parent.plain_chars += element.plain_chars
                parent.score += element.score * (
                    _SCORE_PROPAGATION_FACTOR if element.tag in _CONTAINER_TAGS else 1
                )
        for element in self._elements[1:]:
            if element.is_furniture or element.parent.is_furniture:
                element.is_furniture, element.score = True, 0


class InsetBlock(NamedTuple):
    """All of an article's text at one inset path. ``mark`` is a hash of the path and the text."""

    place: int
    mark: int
    n_chars: int


def inserts(lines: list[Line]) -> list[InsetBlock]:
    """Return an article's inset blocks, which may come from the site's template."""
    texts_by_path = {}
    for text, path_hash in lines:
        if path_hash:
            texts_by_path.setdefault(path_hash, []).append(text)
    return [
        InsetBlock(path_hash, _hash(path_hash, *texts), sum(map(len, texts)))
        for path_hash, texts in texts_by_path.items()
    ]


def article_fingerprint(lines: list[Line]) -> int:
    """Hash the first structural line (usually a heading), falling back to the longest line.

    Different versions of the same article are likely to share this fingerprint.
    """
    title = next((line.text for line in lines if line.place is None), None)
    return _hash(0, title or max((line.text for line in lines), key=len, default=""))


def _inset_path_hash(element: Element, parent_hash: int | None) -> int | None:
    if parent_hash is None or element.tag in _STRUCTURAL_TAGS:
        return None
    is_inset = (
        parent_hash or element.tag in _CONTAINER_TAGS or element.step != element.tag
    )
    return (
        _hash(parent_hash, element.step)
        if is_inset and element.tag in _BLOCK_TAGS
        else parent_hash
    )


def _hash(seed: int, *texts: str) -> int:
    digest = blake2b("\n".join([str(seed), *texts]).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _classify_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(path_segment, is_boilerplate, is_article)`` for a start tag."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS, tag == "article"
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = re.findall(r"[\w-]+", attr_values.get("class", ""))
    names = [*classes, attr_values.get("role", "")]
    if tag not in _HEADING_TAGS and tag != "section":
        # Skip heading and section ids, which are usually generated from their text.
        names.append(attr_values.get("id", ""))
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or any(
            words & _BOILERPLATE_KEYWORDS and not words & _MODIFIER_KEYWORDS
            for words in word_sets
        )
        or "hidden" in attr_values
        or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
    )
    stable_classes = sorted(
        {name.lower() for name in classes if not re.search(r"\d", name)}
    )
    is_article = tag == "article" or attr_values.get("itemprop") == "articleBody"
    return (
        ".".join([tag, *stable_classes]),
        is_boilerplate and tag != "main",
        is_article,
    )
