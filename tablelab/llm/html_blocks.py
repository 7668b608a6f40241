"""Parse HTML, including malformed markup, into leaf text blocks in a single linear pass.

A block is the text between two block-level tags, along with its ancestor path. Inline markup is
stripped, and ``<br>`` is treated as whitespace. Scripts, styles, comments and hidden elements have
no visible text and produce no blocks. Inline ads in the middle of a sentence are also dropped.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = """
    other body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tr td th caption pre
    blockquote figure figcaption section article main nav header footer aside form fieldset button
    select option dialog menu details summary address center
""".split()
_INLINE_TAGS = set("""
    html head a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var
    """.split())
_ROOT_TAGS = ("html", "body")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set("audio canvas datalist object svg template video".split())
# Each of these start tags implicitly closes the listed elements. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}

# Tags and class/id/role keywords that identify the sections of a page.
_BOILERPLATE_TAGS = set(
    "nav header footer aside address button select dialog menu".split()
)
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored".split()
)
_LAYOUT_WORDS = set(
    "nav navbar menu header banner footer sidebar side aside rail widget".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _LAYOUT_WORDS,
    """
    navigation menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar
    masthead foot contentinfo copyright legal colophon disclaimer
    complementary related recommended popular trending teaser tags promo promotion
    notice notification alert cookie cookies consent gdpr popup modal overlay dialog paywall
    search login signup subscribe newsletter share sharing social byline meta skip
    comment comments reply replies respond responses discussion disqus
    """.split(),
)
_ARTICLE_WORDS = set("article content entry post prose story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"main"}
# Modifier classes like "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|and|tag|category|layout)[-_]"
    r"|[-_](?:open|closed|enabled|disabled|free)$"
)
# Compound names without a separator, like "topnav" and "commentlist".
_COMPOUND_NAME_PATTERN = re.compile(
    r"(?:top|bottom|left|right|site|page|main|sub|global|user|reader)?"
    rf"({'|'.join(sorted(_BOILERPLATE_WORDS | _ARTICLE_WORDS))})"
    r"(?:area|banner|bar|block|body|box|container|links|list|section|slot|text|unit|wrap|wrapper)?"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}


class Path(NamedTuple):
    """An element and its ancestors. ``tags`` and ``names`` are bitmasks.

    ``names`` has one hashed bit per word in their classes, ids and roles. ``article`` is the
    1-based index of the innermost article on the page, and ``nested`` is set if it is inside
    another article. The other flags mark general content or boilerplate (``furniture``).

    Some sites wrap the whole page in a form, or in an element named after its menu or sidebar, so
    ``form`` and ``furniture`` are cleared when content starts. Content inside such boilerplate is
    ``enclosed``. Only the main element clears ``certain`` boilerplate, such as ads and comments.
    """

    tag: int = 0
    tags: int = 0
    names: int = 0
    depth: int = 0
    article: int = 0
    nested: bool = False
    content: bool = False
    furniture: bool = False
    certain: bool = False
    enclosed: bool = False
    form: bool = False
    hidden: bool = False

    def within(self, tag: str) -> bool:
        """Return whether this element or an ancestor has ``tag``, one of ``BLOCK_TAGS``."""
        return bool(self.tags >> _TAG_IDS[tag] & 1)

    def child(
        self, tag: str, names: tuple[str, ...], hidden: bool, n_articles: int
    ) -> Path:
        """Return the path of a child element, given ``n_articles`` seen so far on the page."""
        tag_id = _TAG_IDS.get(tag, 0)
        name_bits = self.names
        for name in names:
            name_bits |= 1 << zlib.crc32(name.encode()) % 63
        is_main = tag == "main"
        is_article = (
            tag == "article" or not self.article and "articlebody" in "".join(names)
        )
        is_content = is_article or is_main or not _CONTENT_WORDS.isdisjoint(names)

        markers = (
            set()
            if is_main
            else _BOILERPLATE_WORDS.intersection(names) | _BOILERPLATE_TAGS & {tag}
        )
        # An article's header contains its title, so it is not boilerplate.
        if markers and (
            self.article or self.within("main") or not _ARTICLE_WORDS.isdisjoint(names)
        ):
            markers.discard("header")
        ends_boilerplate = is_main or is_content and not (markers or self.certain)
        is_certain = tag in markers or not markers <= _LAYOUT_WORDS
        return Path(
            tag=tag_id,
            tags=self.tags | 1 << tag_id,
            names=name_bits,
            depth=self.depth + 1,
            article=n_articles + 1 if is_article else self.article,
            nested=self.nested or is_article and self.article > 0,
            content=self.content or is_content,
            furniture=bool(markers) or self.furniture and not ends_boilerplate,
            certain=is_certain or self.certain and not ends_boilerplate,
            enclosed=self.enclosed
            or self.furniture
            and ends_boilerplate
            and not is_main,
            form="form" in (tag, *names)
            or self.form
            and (self.content or not is_content),
            hidden=hidden or self.hidden,
        )


class TextBlock(NamedTuple):
    """A leaf block's text, path, link density and levels closed since the previous block."""

    text: str
    path: Path
    link_share: float
    levels_left: int


def parse_leaf_blocks(html: str) -> list[TextBlock]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._tags = [""]
        self._paths = [Path()]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_depth = self._link_chars = self._shallowest = self._n_articles = 0

    def add_text(self, text: str) -> None:
        if self._paths[-1].hidden or not (self._pieces or text.strip()):
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        self._pieces.append(text)
        if self._link_depth:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and attributes.endswith("/"):
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr" and not self._paths[-1].hidden:
                self.end_block()
            return
        names, hidden = _describe_element(tag, attributes)
        if tag == "a":
            self._link_depth = len(self._tags) if "href" in attributes.lower() else 0
        if tag in _INLINE_TAGS:
            starts_block = not self._pieces and not self._n_open["pre"]
            is_boilerplate = starts_block and not _BOILERPLATE_WORDS.isdisjoint(names)
            hidden = hidden or not (
                starts_block or tag == "a" or _ADVERT_WORDS.isdisjoint(names)
            )
            if not (hidden or is_boilerplate or self._n_open[tag]):
                return
        elif tag not in _HIDDEN_TAGS:
            while self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            if not (hidden or self._paths[-1].hidden):
                self.end_block()
        self._push(tag, names, hidden or tag in _HIDDEN_TAGS)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" and not self._paths[-1].hidden:
            self.end_block()

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            path = next(path for path in reversed(self._paths) if not path.hidden)
            prev_depth = self.blocks[-1].path.depth if self.blocks else 0
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                TextBlock(text, path, link_density, prev_depth - self._shallowest)
            )
            self._shallowest = path.depth
        self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, names: tuple[str, ...], hidden: bool) -> None:
        path = self._paths[-1].child(tag, names, hidden, self._n_articles)
        self._n_articles = max(self._n_articles, path.article)
        self._tags.append(tag)
        self._paths.append(path)
        self._n_open[tag] += 1

    def _pop(self) -> str:
        if not self._paths[-1].hidden:
            self.end_block()
        self._shallowest = min(self._shallowest, self._paths.pop().depth - 1)
        tag = self._tags.pop()
        self._n_open[tag] -= 1
        if len(self._tags) < self._link_depth:
            self._link_depth = 0
        return tag


def _describe_element(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    if not attributes or tag in _ROOT_TAGS:
        return (), False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if _is_slug(tag, attrs.get("id", "")):
        del attrs["id"]
    tokens = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    non_modifiers = " ".join(
        token for token in tokens if not _MODIFIER_CLASS_PATTERN.search(token)
    )
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", non_modifiers)]
    stems = [
        compound[1]
        for word in words
        if (compound := _COMPOUND_NAME_PATTERN.fullmatch(word))
    ]
    style = attrs.get("style", "").replace(" ", "").lower()
    hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    return (*words, *stems), hidden


def _is_slug(tag: str, element_id: str) -> bool:
    """Return whether an id looks like a heading slug, which does not indicate an element's role."""
    is_heading_id = (
        tag in _HEADING_TAGS
        and element_id != ""
        and not element_id.startswith("comments")
    )
    return (
        is_heading_id
        or element_id.count("-") >= 3
        and element_id.replace("-", "").isalpha()
    )
