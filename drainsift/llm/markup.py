"""Tokenize HTML, including malformed pages, into tags and text runs in linear time."""

import bisect
import collections
import html
import itertools
import re
from typing import NamedTuple

WORDS, LINK_WORDS, BLANK, FURNITURE, OTHER_TAG = (
    "#words",
    "#link",
    "#blank",
    "#furniture",
    "#other",
)

# HTML element names, grouped by how they lay out text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form head header hgroup hr html "
    "legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that indicate main content. More specific keywords rank higher.
_CONTENT_RANKS = {
    "content": 1,
    "main": 1,
    "article": 2,
    "articlebody": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
_ARTICLE_RANK = 3
_TEASER_SHARE = 0.1

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Ignore modifiers like "has-sidebar" or "tag-social", which don't name the element's role, and hashes like "x7ad3f".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with)-\S*+|(?<![^\W_])[a-z]*+\d++[a-z][^\W_]*+",
    re.IGNORECASE,
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HEADER, _NOT_CONTENT = -1, -2


class Token(NamedTuple):
    """A tag or text run, with its kind, the text it adds to the page, and its word count (1 for a tag)."""

    kind: str
    text: str
    count: int


class _Element(NamedTuple):
    start: int
    end: int
    rank: int


class Page:
    """An HTML page parsed into ``tokens``, with boilerplate and main content identified from its markup.

    ``furniture`` lists the token ranges of boilerplate such as menus, adverts, forms and comments. ``content`` lists
    the ranges marked as main content, if any. Scripts, styles and HTML comments produce no tokens.
    """

    def __init__(self, source: str):
        self.tokens: list[Token] = []
        self._open: list[tuple[str, int, int]] = []
        self._depths: collections.Counter[str] = collections.Counter()
        self._elements: list[_Element] = []
        pos = 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[pos : match.start()])
            pos = match.end()
            if match[3]:
                self._add_tag(match[3].lower(), bool(match[2]), match[4])
        self._add_text(source[pos:])
        while self._open:
            self._close(self._open[-1][0])
        self._elements.sort()
        self._words = [
            0,
            *itertools.accumulate(
                token.count * (token.kind == WORDS) for token in self.tokens
            ),
        ]
        self.furniture, candidates = self._sort_out()
        self.content = self._main_ranges(candidates)
        if self.content:
            self.content[0] = self._with_headline(self.content[0])

    def _add_text(self, source: str) -> None:
        if source:
            text = (
                html.unescape(source)
                if "&#" not in source
                else _unescape_char_refs(source)
            )
            num_words = len(text.split())
            self.tokens.append(
                Token(
                    (
                        BLANK
                        if not num_words
                        else LINK_WORDS if self._depths["a"] else WORDS
                    ),
                    text,
                    num_words,
                )
            )

    def _add_tag(self, name: str, is_closing: bool, attributes: str) -> None:
        is_block = name in PARAGRAPH_TAGS or name in LAYOUT_TAGS
        if is_closing:
            self._close(name)
        else:
            if is_block and name != "br":
                self._close("p")
            if (
                name in _IMPLICITLY_CLOSED_TAGS
                and self._open
                and self._open[-1][0] == name
            ):
                self._close(name)
            if name not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
                self._open.append(
                    (name, len(self.tokens) + 1, _rank_element(name, attributes))
                )
                self._depths[name] += 1
        self.tokens.append(
            Token(
                name if is_block or name in INLINE_TAGS else OTHER_TAG,
                " " * is_block,
                1,
            )
        )

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its unclosed descendants."""
        closed_name = None
        while self._depths[name] and closed_name != name:
            closed_name, start, rank = self._open.pop()
            self._depths[closed_name] -= 1
            if rank:
                self._elements.append(_Element(start, len(self.tokens), rank))

    def _word_count(self, element: _Element) -> int:
        return self._words[element.end] - self._words[element.start]

    def _sort_out(self) -> tuple[list[range], list[_Element]]:
        """Return the outermost boilerplate ranges and the candidate content elements outside them.

        An article's own header is not boilerplate, nor is a wrapper containing the headline and most of the words.
        """
        landmarks = [
            pos for pos, token in enumerate(self.tokens) if token.kind in ("h1", "main")
        ]
        boilerplate, candidates, article_end = [], [], 0
        for element in self._elements:
            start, end, rank = element
            if boilerplate and start <= boilerplate[-1].stop:
                continue
            if rank > 0:
                candidates.append(element)
                article_end = max(article_end, end if rank > 1 else 0)
            elif rank == _NOT_CONTENT or start > article_end:
                has_landmark = bisect.bisect_left(
                    landmarks, start
                ) < bisect.bisect_left(landmarks, end)
                if not (
                    has_landmark and 2 * self._word_count(element) > self._words[-1]
                ):
                    boilerplate.append(range(start, end))
        return boilerplate, candidates

    def _main_ranges(self, candidates: list[_Element]) -> list[range]:
        """Return the outermost candidate ranges at the highest rank with enough text, excluding article teasers."""
        num_words = self._words[-1] - sum(
            self._words[span.stop] - self._words[span.start] for span in self.furniture
        )
        for rank in range(_ARTICLE_RANK, 0, -1):
            outermost = []
            for element in candidates:
                if element.rank == rank and (
                    not outermost or element.start > outermost[-1].end
                ):
                    outermost.append(element)
            if rank == _ARTICLE_RANK:
                max_words = max(map(self._word_count, outermost), default=0)
                outermost = [
                    element
                    for element in outermost
                    if self._word_count(element) > _TEASER_SHARE * max_words
                ]
            if 3 * sum(map(self._word_count, outermost)) > num_words:
                return [range(start, end) for start, end, _ in outermost]
        return []

    def _with_headline(self, content: range) -> range:
        """Extend a content range without a headline to include the preceding one, if no words separate them."""
        h1_positions = [
            pos
            for pos, token in enumerate(self.tokens[: content.stop])
            if token.kind == "h1"
        ]
        if (
            len(h1_positions) < 2
            or h1_positions[-1] >= content.start
            or self._words[h1_positions[-1]] < self._words[content.start]
        ):
            return content
        return (
            content
            if any(h1_positions[-2] + 1 in span for span in self.furniture)
            else range(h1_positions[-2], content.stop)
        )


def _unescape_char_refs(source: str) -> str:
    """Decode character references, including decimal ones that exceed Python's digit limit for int conversion."""
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", source))


def _rank_element(name: str, attributes: str) -> int:
    """Return a positive rank for a content element, a negative rank for boilerplate, and 0 otherwise."""
    if name in ("html", "body"):
        return 0
    keywords = {name} if name in ("main", "header") else set()
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return _NOT_CONTENT
        if attribute in ("class", "id", "role", "itemprop") and name != "main":
            keywords.update(
                part.lower()
                for part in _NAME_PART_PATTERN.findall(
                    _IGNORED_NAME_PATTERN.sub(" ", value)
                )
            )
    boilerplate_hints = keywords & _BOILERPLATE_KEYWORDS
    if boilerplate_hints or name in _BOILERPLATE_TAGS:
        return _HEADER if boilerplate_hints == {"header"} else _NOT_CONTENT
    return (
        _ARTICLE_RANK
        if name == "article"
        else max((_CONTENT_RANKS.get(word, 0) for word in keywords), default=0)
    )
