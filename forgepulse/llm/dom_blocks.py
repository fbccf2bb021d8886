"""Split an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements that contain no readable content: fallbacks, embedded media and controls.
NON_CONTENT_TAGS = frozenset(
    "template noscript iframe object svg canvas audio video select button".split()
)

# Elements that a start tag implicitly closes when they are the innermost open block.
# Any block-level start tag also closes a `p`.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
}
IMPLIED_END_TAGS |= {"tr": "td th tr"}

# Page regions and the keywords that indicate them in tags, ids, classes and ARIA roles.
REGION_WORDS = {
    "comments": "comment comments reply replies responses disqus",
    "advert": "ad ads adv advert adverts advertisement sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog paywall disclaimer",
    "form": "form newsletter subscribe signup login search",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "sidebar": "aside sidebar side widget complementary related recommended share social",
    "footer": "footer foot contentinfo copyright legal",
    "header": "header masthead",
    "main": "article main content post entry story",
}
_WORD_TO_REGION = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}

# Modifier classes such as `has-sidebar` or `tag-social` do not identify the element's own region.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Unterminated markup matches to the end of the page, so no character is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea)(?=[\s/>])(?:/>|.*?(?:</\1[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(eq=False)
class Element:
    """A block-level element, or an inline element with a class, role or id.

    `words` holds the tokens of those attributes, with id tokens prefixed by `#`. `regions` holds
    the page regions indicated by the tag and the tokens.
    """

    tag: str
    words: list[str]
    regions: list[str]
    parent: "Element | None"


class TextContext(NamedTuple):
    """A text node's enclosing element and block tag, and whether it is inside a link or hidden."""

    element: Element
    block_tag: str = "body"
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """A block's text, the context of its longest text node, and its link density."""

    text: str
    setting: TextContext
    link_share: float


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty, visible blocks in page order, with entities decoded and whitespace collapsed.

    Malformed HTML is tolerated: unclosed elements are closed with their parent, and unmatched end
    tags are ignored.
    """
    parser = _PageParser()
    tokens = _MARKUP.split(html)
    parser.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        *[tokens[group::5] for group in range(2, 6)]
    ):
        if tag:
            tag = tag.lower()
            if not slash:
                parser.open(tag, attributes)
            if slash or (tag in NON_CONTENT_TAGS and attributes.endswith("/")):
                parser.close(tag)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> list[str]:
    # Skip heading ids, which are anchors generated from the heading text.
    prefixes = {"class": "", "role": ""} | ({} if tag in HEADINGS else {"id": "#"})
    return [
        prefix + word.lower()
        for name, prefix in prefixes.items()
        if name in attributes
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attributes[name]))
    ]


class _PageParser:
    """Track the stack of open elements and accumulate the parsed blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", TextContext(Element("body", [], [], None)))]
        self._open_tags = Counter()
        self._parts: list[tuple[str, TextContext]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            for implied_tag in ["p", *IMPLIED_END_TAGS.get(tag, "").split()]:
                if self._open[-1][1].block_tag == implied_tag:
                    self.close(implied_tag)
            if not self._open[-1][1].unseen:
                self.end_block()
        if tag == "br":
            self.add_text(" ")
        if tag not in VOID_TAGS:
            parsed_attributes = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            self._open.append((tag, self._setting_of(tag, parsed_attributes)))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag, context = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS and not context.unseen:
                self.end_block()
            if closed_tag == tag:
                return

    def add_text(self, text: str) -> None:
        context = self._open[-1][1]
        if not context.unseen:
            self._parts.append((unescape(text), context))

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (words := "".join([text for text, _ in parts]).split()):
            lengths = [len(text.strip()) for text, _ in parts]
            link_chars = sum(
                length
                for length, (_, context) in zip(lengths, parts)
                if context.in_link
            )
            longest_part = parts[lengths.index(max(lengths))]
            self.blocks.append(
                Block(" ".join(words), longest_part[1], link_chars / sum(lengths))
            )

    def _setting_of(self, tag: str, attributes: dict[str, str]) -> TextContext:
        element, block_tag, in_link, parent_hidden = self._open[-1][1]
        # Inside `pre`, classes such as `comment` are syntax highlighting rather than page regions.
        words = (
            _extract_attribute_words(tag, attributes)
            if attributes and block_tag != "pre"
            else []
        )
        if (words or tag in BLOCK_TAGS) and tag not in ("html", "body"):
            regions = {
                _WORD_TO_REGION.get(word.lstrip("#")) for word in (tag, *words)
            } - {None}
            element = Element(tag, words, sorted(regions), element)
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        return TextContext(
            element,
            tag if tag in BLOCK_TAGS else block_tag,
            in_link or (tag == "a" and "href" in attributes),
            parent_hidden or tag in NON_CONTENT_TAGS or bool(hidden),
        )
