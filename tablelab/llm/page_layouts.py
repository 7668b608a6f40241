"""Synthetic training pages for the block classifier, with random layouts and known labels.

Crawled pages can only be labelled from what their markup indicates. Synthetic pages add comments,
notices and sidebars in varied positions, often without semantic markup, so the classifier also
learns to use links, text lengths and neighbouring blocks.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from html import escape

from tablelab.llm.html_blocks import TextBlock, parse_leaf_blocks

# Page section -> (common container selectors, common phrases).
_BOILERPLATE_TEMPLATES = {
    "menu": (
        "nav div.menu div.navbar div.breadcrumbs",
        "Home|News|About us|Contact|Log in",
    ),
    "header": ("header div.header div.masthead", "Skip to content|Welcome to our site"),
    "footer": (
        "footer div.footer div.copyright",
        "© All rights reserved.|Privacy policy|Terms",
    ),
    "sidebar": (
        "aside div.sidebar div.related div.widget",
        "Related articles|Most read|Archive",
    ),
    "notice": (
        "div.cookie-notice div.alert dialog",
        "We use cookies to improve this site.|Accept",
    ),
    "advert": (
        "div.ad div.sponsored div.promo aside",
        "Advertisement|Sponsored|Buy now and save!",
    ),
    "form": (
        "form div.newsletter div.search",
        "Subscribe to our newsletter|Your email|Search",
    ),
    "share": (
        "div.share div.tags div.social footer",
        "Share this|Read more|Print|Next page",
    ),
    "comments": (
        "section.comments div.comments div.discussion",
        "Comments|Leave a reply|Reply",
    ),
    "teasers": (
        "div.related section.recommended aside",
        "More stories|You may also like",
    ),
    "article": ("article article main div.content div.post div.entry-content", ""),
    "column": ("main div.main div.content div.wrapper div", ""),
}
_CONTAINER_TAGS = [
    ("<div>", "</div>"),
    ("<table><tr><td>", "</table>"),
    ("<div><div>", "</div>"),
]
# Page-level wrapper classes whose names could be mistaken for boilerplate.
_WRAPPER_CLASSES = [
    "sidebar-left",
    "nav-fixed",
    "sticky-header",
    "below-banner",
    "widget",
]

# HTML fragments as (html, is_article) pairs.
_Fragments = list[tuple[str, bool]]


class SyntheticPageGenerator:
    """Generates pages from spans of the given words, padded with random words if there are few."""

    def __init__(self, words: Sequence[str], seed: int):
        self._rng = random.Random(seed)
        random_words = [
            self._name() for _ in range(max(2000 - len(words), len(words) // 8))
        ]
        self._words = [escape(word) for word in [*words, *random_words]]
        self._candour = 1.0

    def labelled(self) -> tuple[list[TextBlock], list[bool]]:
        """Generate a page and return its text blocks and their labels (True for article text)."""
        fragments = self.pieces()
        labels = [
            is_article
            for html, is_article in fragments
            for _ in parse_leaf_blocks(html)
        ]
        return parse_leaf_blocks("".join(html for html, _ in fragments)), labels

    def pieces(self) -> _Fragments:
        """Generate a page's fragments, with semantic markup on all, some or none of its sections."""
        self._candour = self._rng.choice([1.0, 1.0, 0.6, 0.0])
        article = self._article()
        after_article = self._some(
            share=0.3, advert=0.2, sidebar=0.2, teasers=0.15, comments=0.5
        )
        column = (
            self._some(menu=0.15, advert=0.25)
            + article
            + after_article
            + self._some(form=0.2)
        )
        if self._chance(0.5):
            column = self._held("column", column)
        middle = [
            self._some(sidebar=0.25, teasers=0.05),
            column,
            self._some(sidebar=0.45),
        ]
        top = self._some(notice=0.25, header=0.55, menu=0.7)
        bottom = self._some(footer=0.8, notice=0.2)
        if self._chance(0.08):
            page = article
        elif self._chance(0.1):
            if self._chance(0.5):
                top = [(self._phrase("header"), False)]
                bottom = [(self._imprint(), False)]
            page = _build_table_layout([[top], middle, [bottom]])
        else:
            flattened = [fragment for cell in middle for fragment in cell]
            page = top + self._framed(flattened, article) + bottom
        in_form = self._candour == 1 and self._chance(0.05)
        return [("<body>" * self._chance(0.85) + "<form>" * in_form, False), *page]

    def _framed(self, fragments: _Fragments, article: _Fragments) -> _Fragments:
        if _has_content_markup(article) and self._chance(0.2):
            return _wrap_fragments(
                f'<div class="{self._rng.choice(_WRAPPER_CLASSES)}">',
                fragments,
                "</div>",
            )
        open_tag, close_tag = (
            self._rng.choice(_CONTAINER_TAGS) if self._chance(0.4) else ("", "")
        )
        return _wrap_fragments(open_tag, fragments, close_tag)

    def _article(self) -> _Fragments:
        [heading_level] = self._rng.choices([1, 2, 3], [16, 3, 1])
        title = f"<h{heading_level}>{self._run(1, 12)}</h{heading_level}>"
        title_fragments = [(title, True)] if self._chance(0.85) else []
        body = []
        for _ in range(1 + int(self._rng.expovariate(1 / 7))):
            body.append((self._passage(), True))
            body += self._some(named=True, advert=0.05, sidebar=0.02, form=0.02)
        if self._chance(0.25):
            body = _wrap_fragments("<div>", body, "</div>")
        if self._chance(0.06):
            return (
                title_fragments + body
                if self._chance(0.8)
                else [(f"<div>{self._prose()}</div>", True)]
            )
        body += self._some(named=True, share=0.15, comments=0.1)
        wrapped = self._held("article", title_fragments + body)
        if not wrapped[0][0].startswith(("<article", "<main")):
            return wrapped
        if title_fragments and self._chance(0.35):
            title = f"<h1>{self._link(3, 12)}</h1>" if self._chance(0.3) else title
            byline = f"<p>{self._run(2, 8)}</p>" * self._chance(0.6)
            wrapped[1:2] = [(f"<header>{title}", True), (f"{byline}</header>", False)]
        if self._chance(0.08) and body[-1][1]:
            wrapped.insert(-1, (f"<p>{self._imprint()}</p>", True))
        if self._chance(0.15):
            posts = "".join(
                f"<article><p>{self._prose()}</p></article>" for _ in self._few()
            )
            heading = f"<h2>{self._phrase('comments')}</h2>" * self._chance(0.8)
            wrapped.insert(-1, (f"<section>{heading}{posts}</section>", False))
        return (
            _wrap_fragments("<article>", wrapped, "</article>")
            if self._chance(0.05)
            else wrapped
        )

    def _passage(self) -> str:
        if self._chance(0.72):
            link = f" {self._link(1, 4)} {self._prose()}" * self._chance(0.2)
            return f"<p>{self._prose()}{link}</p>"
        rows = range(self._rng.randint(2, 4))
        return self._rng.choice(
            [
                "<{0}>{1}</{0}>".format(
                    self._rng.choice(["h2", "h3", "h4"]), self._run(1, 8)
                ),
                f"<section><h2>{self._run(1, 8)}</h2><p>{self._prose()}</p></section>",
                self._listed([self._run(1, 16) for _ in rows]),
                f"<blockquote>{'<p>' * self._chance(0.5)}{self._prose()}</blockquote>",
                "<{0}>{1}</{0}>".format(
                    self._rng.choice(["pre", "div"]), self._prose()
                ),
                f"<figure><figcaption>{self._run(2, 12)}</figcaption></figure>",
                f"<dl><dt>{self._run(1, 3)}<dd>{self._run(3, 16)}</dl>",
                f"<table>{''.join(f'<tr><th>{self._run(1, 2)}<td>{self._run(1, 5)}' for _ in rows)}"
                "</table>",
            ]
        )

    def _some(self, named: bool = False, **probabilities: float) -> _Fragments:
        """Generate each listed boilerplate section with its given probability."""
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        wrapped = [
            self._held(section, [(self._furniture(section, named), False)], named)
            for section in sections
        ]
        return [
            ("".join(html for html, _ in fragments), False) for fragments in wrapped
        ]

    def _furniture(self, section: str, named: bool) -> str:
        rng, phrase = self._rng, self._phrase(section)
        links = [
            self._link(1, 7 if section == "sidebar" else 2)
            for _ in range(rng.randint(1, 6))
        ]
        links = (
            self._listed(links)
            if self._chance(0.6)
            else f"<div>{' | '.join(links)}</div>"
        )
        text = self._prose() if named or self._candour == 1 else f"{self._run(2, 18)}."
        text = rng.choice(["{}", "<p>{}</p>"]).format(
            f"{phrase} " * self._chance(0.6) + text
        )
        heading = "<{0}>{1}</{0}>".format(rng.choice(["h2", "h3", "h4"]), phrase)
        match section:
            case "menu" | "share":
                return links
            case "header":
                site_name = "<{0}>{1}</{0}>".format(
                    rng.choice(["h1", "div"]), self._link(1, 3)
                )
                return rng.choice(
                    [site_name, site_name + links, site_name + text, text, phrase]
                )
            case "teasers":
                tag = rng.choice(["article", "div"])
                template = f"<{tag}><h3>{{}}</h3><p>{{}}.</p></{tag}>"
                teasers = [
                    template.format(self._link(3, 9), self._run(6, 24))
                    for _ in self._few()
                ]
                return heading * self._chance(0.5) + "".join(teasers)
            case "footer":
                copyright_notice = "<{0}>{1}</{0}>".format(
                    rng.choice(["address", "p"]), self._imprint()
                )
                contact = f"<address>{self._run(2, 9)}</address>"
                return rng.choice(
                    [text, links + text, text + links, copyright_notice, contact]
                )
            case "sidebar":
                content = rng.choice([links, links, text + links, text])
                if self._chance(0.25):
                    content = f'<div class="content">{content}</div>'
                return heading * self._chance(0.7) + content
            case "comments":
                template = rng.choice(
                    [
                        "<div><div>{0}</div><p>{1}</p></div>",
                        "<div><b>{0}</b><p>{1}</p><a href='#'>Reply</a></div>",
                        "<ol><li><article><h4>{0}</h4><div><p>{1}</p></div></article></ol>",
                        "<div><p>{1}</p></div>",
                    ]
                )
                authors = [self._run(1, 4) for _ in self._few()]
                posts = [template.format(author, self._prose()) for author in authors]
                return heading * self._chance(0.8) + "".join(posts)
            case _:
                return text + rng.choice(
                    ["", f"<button>{phrase}</button>", self._link(1, 3)]
                )

    def _held(
        self, section: str, fragments: _Fragments, named: bool = False
    ) -> _Fragments:
        """Wrap fragments in an element whose tag or class may or may not identify the section."""
        if named or self._chance(self._candour):
            tag, _, css_class = self._rng.choice(
                _BOILERPLATE_TEMPLATES[section][0].split()
            ).partition(".")
        else:
            tag = self._rng.choice(["div", "div", "div", "section"])
            css_class = ""
        css_classes = " ".join(
            [css_class, *(self._name() for _ in range(self._rng.randint(0, 2)))]
        )
        return _wrap_fragments(f'<{tag} class="{css_classes}">', fragments, f"</{tag}>")

    def _phrase(self, section: str) -> str:
        common_phrase = self._rng.choice(_BOILERPLATE_TEMPLATES[section][1].split("|"))
        return common_phrase if self._chance(0.5) else self._run(1, 4)

    def _imprint(self) -> str:
        return f"{self._rng.choice(['©', 'Copyright'])} {self._run(2, 12)}{'.' * self._chance(0.6)}"

    def _few(self) -> range:
        return range(self._rng.randint(1, 4))

    def _listed(self, items: Sequence[str]) -> str:
        tag = self._rng.choice(["ul", "ul", "ol"])
        return f"<{tag}>{''.join(f'<li>{item}</li>' for item in items)}</{tag}>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='#'>{self._run(min_words, max_words)}</a>"

    def _prose(self) -> str:
        n_words = min(1 + int(self._rng.lognormvariate(3.1, 1.1)), 400)
        return self._run(n_words, n_words) + "." * self._chance(0.85)

    def _run(self, min_words: int, max_words: int) -> str:
        start = self._rng.randrange(len(self._words) - max_words)
        return " ".join(
            self._words[start : start + self._rng.randint(min_words, max_words)]
        )

    def _name(self) -> str:
        return "".join(
            self._rng.choices(string.ascii_lowercase, k=self._rng.randint(4, 8))
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability


def _wrap_fragments(open_tag: str, fragments: _Fragments, close_tag: str) -> _Fragments:
    return [(open_tag, False), *fragments, (close_tag, False)]


def _has_content_markup(article: _Fragments) -> bool:
    return bool(
        re.match('<article|<main|<div class="(content|post|entry)', article[0][0])
    )


def _build_table_layout(rows: Sequence[Sequence[_Fragments]]) -> _Fragments:
    """Lay out page fragments in the cells of an HTML table."""
    fragments = []
    for row in rows:
        cells = [
            fragment
            for cell in row
            for fragment in _wrap_fragments("<td>", cell, "</td>")
        ]
        fragments += _wrap_fragments("<tr>", cells, "</tr>")
    return _wrap_fragments("<table>", fragments, "</table>")
