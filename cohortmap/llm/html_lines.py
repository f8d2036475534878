"""Extract the visible lines of a web page and classify each one using the page's markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple, Self

# Line zones: boilerplate, possible content with no article markup, or content marked up as the article.
FURNITURE, UNMARKED, ARTICLE = 0, 1, 2

# HTML elements that start a new line, that have no end tag, and that are implicitly closed by a sibling's start tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_AUTO_CLOSED_SIBLING_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

# Matches a comment, an element with no visible text, a tag or a declaration. Each may be truncated at the end of input.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(iframe|noscript|script|style|template|textarea|title)(?=[\s>])[^>]*+(?<!/)>(.*?)(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MAX_NESTING_DEPTH = 100

# Minimum number of characters in an element's paragraphs for it to count as the body of an unmarked article.
_MIN_BODY_LENGTH = 200


class ParsedPage(NamedTuple):
    title: str
    lines: list[str]
    zones: list[int]


@dataclass(eq=False)
class _Element:
    """An HTML element and the context that applies to all text inside it.

    `suspect` is the nearest enclosing element that looks like boilerplate, and `article` is the outermost one marked up
    as an article. Elements with the same tags and classes up to the root have the same `path`.
    """

    tag: str = ""
    parent: Self | None = None
    path: int = 0
    is_furniture: bool = False
    suspect: Self | None = None
    article: Self | None = None
    in_main: bool = False
    in_link: bool = False
    in_headline: bool = False

    def child(self, tag: str, attribute_text: str) -> Self:
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        names = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        name_tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
        path = hash((self.path, tag, attributes.get("class")))
        child = _Element(**vars(self) | {"tag": tag, "parent": self, "path": path})
        if tag == "main" or attributes.get("role", "").strip("'\"") == "main":
            child.in_main, child.suspect, name_tokens = True, None, set()
        elif tag == "article" or "articleBody" in attributes.get("itemprop", ""):
            child.article = self.article or child
        in_marked_content = child.article or child.in_main
        child.in_link |= tag == "a" and "href" in attributes
        child.in_headline |= tag == "h1"
        child.is_furniture |= tag in _BOILERPLATE_TAGS or (
            tag == "header" and not in_marked_content
        )
        child.is_furniture |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        has_boilerplate_name = name_tokens & _BOILERPLATE_KEYWORDS or (
            "header" in name_tokens and not in_marked_content
        )
        if tag == "form" or (has_boilerplate_name and tag not in ("html", "body")):
            child.suspect = child
        return child

    def lineage(self) -> Iterator[Self]:
        """Yield this element and its ancestors up to the depth limit, which in practice only unclosed tags exceed."""
        element = self
        for _ in range(_MAX_NESTING_DEPTH):
            yield element
            if (element := element.parent) is None:
                return


# The text fragments between two block boundaries, each paired with its enclosing element.
_Block = list[tuple[str, _Element]]


def parse_page(html: str) -> ParsedPage:
    """Split a page into lines at block elements, decoding character references and collapsing whitespace."""
    title, blocks = _parse_blocks(html)
    wrappers = _find_article_wrappers(blocks)
    content_blocks = [
        [
            (text, element)
            for text, element in block
            if not element.is_furniture and element.suspect in wrappers
        ]
        for block in blocks
    ]
    lines = [
        _get_block_text(content) or _get_block_text(block)
        for content, block in zip(content_blocks, blocks)
    ]
    candidates = {
        line_no: fragments
        for line_no, content in enumerate(content_blocks)
        if (fragments := _get_non_blank_fragments(content))
    }
    zones = dict.fromkeys(
        _find_marked_article_lines(candidates), ARTICLE
    ) or dict.fromkeys(_infer_article_lines(candidates), UNMARKED)
    return ParsedPage(
        title, lines, [zones.get(line_no, FURNITURE) for line_no in range(len(lines))]
    )


def _get_block_text(block: _Block) -> str:
    return " ".join("".join(text for text, _ in block).split())


def _get_non_blank_fragments(block: _Block) -> _Block:
    return [(text, element) for text, element in block if not text.isspace()]


def _non_link_text_length(block: _Block) -> int:
    return sum(
        len(text.strip(" \n|·»›/-")) for text, element in block if not element.in_link
    )


def _parse_blocks(html: str) -> tuple[str, list[_Block]]:
    """Return the page title and its non-blank text blocks."""
    title, blocks, open_tags, element = "", [[]], Counter(), _Element()

    def close_tag(tag: str) -> _Element:
        current = element
        while current.tag != tag:
            open_tags[current.tag] -= 1
            current = current.parent
        open_tags[tag] -= 1
        return current.parent

    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff") + "<!>")
    for text, raw_tag, raw_text, closing_slash, tag, attribute_text in zip(
        *[iter(parts)] * 6
    ):
        if text := unescape(text):
            blocks[-1].append((text, element))
        if raw_tag and raw_tag.lower() == "title":
            title = title or raw_text
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            blocks.append([])
            if open_tags["p"] and tag != "br" and not closing_slash:
                element = close_tag("p")
        if closing_slash and open_tags[tag]:
            element = close_tag(tag)
        elif (
            not closing_slash
            and tag not in _VOID_TAGS
            and (tag in _BLOCK_TAGS or tag == "a" or not attribute_text.endswith("/"))
        ):
            if element.tag in _AUTO_CLOSED_SIBLING_TAGS.get(tag, ()):
                element = close_tag(element.tag)
            open_tags[tag] += 1
            element = element.child(tag, attribute_text)
    return title, list(filter(_get_non_blank_fragments, blocks))


def _find_article_wrappers(blocks: list[_Block]) -> set[_Element | None]:
    """Return suspected boilerplate elements that contain the article's headline, such as a page-wide form."""
    text_lengths, headlines = Counter(), []
    for text, element in (
        fragment
        for block in blocks
        for fragment in block
        if not fragment[1].is_furniture
    ):
        if element.in_headline:
            headlines.append(element)
        elif not element.in_link:
            text_lengths[element.suspect] += len(text.strip())
    half_length = text_lengths.total() / 2
    return {
        None,
        *(
            headline.suspect
            for headline in headlines
            if headline.article or text_lengths[headline.suspect] > half_length
        ),
    }


def _find_marked_article_lines(candidates: dict[int, _Block]) -> list[int]:
    """Return the line numbers of the marked-up article. Teasers marked as articles have too little text to qualify."""
    first_elements = {line_no: block[0][1] for line_no, block in candidates.items()}
    if articles_with_headline := {
        element.article
        for element in first_elements.values()
        if element.article and element.in_headline
    }:
        return [
            line_no
            for line_no, element in first_elements.items()
            if element.article in articles_with_headline
        ]
    text_lengths = {
        line_no: _non_link_text_length(block) for line_no, block in candidates.items()
    }
    if 3 * sum(
        length
        for line_no, length in text_lengths.items()
        if first_elements[line_no].article
    ) > sum(text_lengths.values()):
        start = min(
            line_no for line_no, element in first_elements.items() if element.article
        )
        headline_lines = [
            line_no
            for line_no, element in first_elements.items()
            if element.in_headline and start - 3 <= line_no < start
        ]
        return headline_lines + [
            line_no for line_no, element in first_elements.items() if element.article
        ]
    return _infer_article_lines(
        {
            line_no: block
            for line_no, block in candidates.items()
            if first_elements[line_no].in_main
        }
    )


def _infer_article_lines(candidates: dict[int, _Block]) -> list[int]:
    """Return the likely line numbers of an unmarked article, excluding menus and content far from its body.

    The body is the element with the most text in its direct child paragraphs. If it has a headline, the article is the
    lowest common ancestor of the two, plus any elements with the same path as the body.
    """
    containers, text_lengths = {}, Counter()
    for line_no, block in candidates.items():
        length, first_element = _non_link_text_length(block), block[0][1]
        if first_element.in_headline or 4 * length >= sum(
            len(text) for text, element in block if element.in_link
        ):
            paragraph = next(
                (
                    element
                    for element in first_element.lineage()
                    if element.tag in _BLOCK_TAGS
                ),
                first_element,
            )
            containers[line_no] = paragraph.parent or paragraph
            text_lengths[containers[line_no]] += length
    if max(text_lengths.values(), default=0) < _MIN_BODY_LENGTH:
        return list(containers)
    [(body, _)] = text_lengths.most_common(1)
    body_end = max(
        line_no for line_no, container in containers.items() if container is body
    )
    headline_containers = [
        container
        for line_no, container in containers.items()
        if line_no <= body_end and candidates[line_no][0][1].in_headline
    ]
    headline_ancestors = (
        set(headline_containers[-1].lineage()) if headline_containers else set()
    )
    article = next(
        (element for element in body.lineage() if element in headline_ancestors), None
    )
    return [
        line_no
        for line_no, container in containers.items()
        if not article
        or container.path == body.path
        or _may_be_descendant(container, article)
    ]


def _may_be_descendant(element: _Element, ancestor: _Element) -> bool:
    lineage = list(element.lineage())
    return ancestor in lineage or len(lineage) == _MAX_NESTING_DEPTH
