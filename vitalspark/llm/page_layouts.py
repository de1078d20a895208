"""Labelled web pages made from rules: many layouts with the main text marked.

They teach the main-text model what surrounds an article. Their words mean
nothing; what varies is how pages name and nest their parts, how long texts
are, and which parts a page has at all.
"""

from __future__ import annotations

import random

from vitalspark.llm.page_blocks import MARK

# What pages call their parts, in class names and ids; the first ones of some are tags of their own.
PARTS = {
    "nav": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs skip",
    "header": "header masthead branding logo topbar top slogan",
    "footer": "footer colophon copyright legal bottom imprint credits",
    "aside": "aside sidebar widget related recommended trending popular teaser toc share social follow more",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe paywall warning announcement dialog",
    "ad": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted banner dfp adsense outbrain taboola",
    "form": "form search login signin signup register contact survey poll feedback",
    "comments": "comments comment discussion disqus replies reply respond responses reactions thread",
}
MAIN = "article main content post entry story body text page blog news prose document"
AROUND = "site page main global primary content post article wrap wrapper container inner box block area section list item left right"
_PARTS = {kind: names.split() for kind, names in PARTS.items()}
_TAGS = {"nav", "header", "footer", "aside", "form"}
_MAIN, _AROUND = MAIN.split(), AROUND.split()
_SYLLABLES = "an ba den el fo gri hu is ka lor mé nu or pa qui ra sch ta un vé wi xo yo zä ção ть 学".split()


class _Page:
    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.draw.random() < share

    def words(self, most: int) -> str:
        n = max(1, int(most ** self.draw.random()))
        mark = self.draw.choice(["", "", "", "", "!!", "$$$", " &amp;", "|", "#"])
        text = " ".join("".join(self.draw.choices(_SYLLABLES, k=self.draw.randint(1, 4))) + mark for _ in range(n))
        return text.upper() if self.chance(0.05) else text.capitalize()

    def text(self, most: int = 120) -> str:
        return " ".join(self.words(20) + self.draw.choice(".....?!:") for _ in range(max(1, int((most / 10) ** self.draw.random()))))

    def link(self, most: int = 4) -> str:
        return f'<a href="/{self.draw.randrange(999)}">{self.words(most)}</a>'

    def named(self, names: list[str]) -> str:
        """An attribute that holds one of the names, often joined with a word that says little."""
        name = self.draw.choice(names)
        if self.chance(0.5):
            both = [name, self.draw.choice(_AROUND)]
            self.draw.shuffle(both)
            name = self.draw.choice("-_ ").join(both)
        return f' {self.draw.choice(["class", "class", "id"])}="{name}"'

    def part(self, kind: str, inside: str) -> str:
        own = kind in _TAGS and self.chance(0.5)
        tag = kind if own else self.draw.choice(["div", "div", "section", "ul" if "<li" in inside else "p" if "<" not in inside else "div"])
        name = self.named(_PARTS[kind]) if not own or self.chance(0.4) else ""
        return f'<{tag}{name} {MARK}="0">{inside}</{tag}>'

    def links(self) -> str:
        items = "".join(f"<li>{self.link()}</li>" for _ in range(self.draw.randint(1, 9)))
        return items if self.chance(0.3) else f"<ul>{items}</ul>"

    def filling(self, kind: str) -> str:
        """What such a part holds; any may hold plain sentences, as an article does."""
        say = self.draw.choice([self.text(60), f"<p>{self.text(60)}</p>", f"<h3>{self.words(6)}</h3><p>{self.text(60)}</p>"])
        if kind == "comments":
            one = lambda: f'<div{self.named(_PARTS[kind])}><p>{self.words(3)}</p><p>{self.text()}</p></div>' if self.chance(0.5) else f"<p>{self.text()}</p>"
            return f"<h3>{self.words(3)}</h3>" * self.chance(0.5) + "".join(one() for _ in range(self.draw.randint(1, 5)))
        if kind == "form":
            return f"<label>{self.words(3)}</label><input name='q'>{say * self.chance(0.5)}<button>{self.words(2)}</button>"
        if kind == "footer" and self.chance(0.6):
            return f"&copy; {self.draw.randint(1999, 2030)} {say}"
        if kind == "header":
            return f"<h1>{self.words(5)}</h1>{say * self.chance(0.4)}" if self.chance(0.5) else self.link() + say
        return self.links() if kind == "nav" and self.chance(0.8) or self.chance(0.3) else say

    def paragraph(self) -> str:
        text = self.text()
        if self.chance(0.2):
            text += self.draw.choice([f" <b>{self.words(5)}</b>", f" {self.link()} {self.words(9)}", f"<br>{self.text(40)}"])
        end = "" if self.chance(0.1) else "</p>"
        return self.draw.choices([
            f"<p>{text}{end}", f"<div>{text}</div>", f"<h2>{self.words(8)}</h2>", f"<blockquote>{text}</blockquote>",
            "<ul>" + "".join(f"<li>{self.text(30)}</li>" for _ in range(3)) + "</ul>", f"<pre>{text}</pre>",
            f"<table><tr><td>{self.words(4)}<td>{self.words(4)}</table>", f"<figure><figcaption>{text}</figcaption></figure>"],
            [60, 5, 6, 3, 4, 2, 2, 2])[0]

    def story(self) -> str:
        """The title and paragraphs of an article, with other parts among them now and then."""
        lines = [self.paragraph() for _ in range(self.draw.randint(1, 12))]
        for kind in ("ad", "aside", "form", "notice", "footer", "comments"):
            if self.chance(0.12):
                at = len(lines) if kind in ("footer", "comments") else self.draw.randint(0, len(lines))
                lines.insert(at, self.part(kind, self.filling(kind)))
        title = f"<h1>{self.words(12)}</h1>" * self.chance(0.8)
        return (f"<header>{title}</header>" if self.chance(0.1) else title) + "".join(lines)

    def article(self) -> str:
        inside = self.story()
        tag = self.draw.choice(["article", "article", "main", "div", "div", "section", ""])
        if not tag:
            return f'<div {MARK}="1">{inside}</div>'
        name = self.named(_MAIN) if tag in ("div", "section") or self.chance(0.4) else ""
        inside = f'<{tag}{name} {MARK}="1">{inside}</{tag}>'
        return f"<{self.draw.choice(['main', 'div'])}{self.named(_MAIN)}>{inside}</div></main>" if self.chance(0.3) else inside

    def html(self) -> str:
        some = lambda share, *kinds: [self.part(k, self.filling(k)) for k in kinds if self.chance(share)]
        before = some(0.5, "header", "nav") + some(0.25, "notice", "ad", "aside", "form")
        after = some(0.3, "comments", "aside", "ad") + some(0.15, "form", "notice", "nav") + some(0.6, "footer")
        self.draw.shuffle(before)
        if self.chance(0.15):  # a page that is little more than its text
            return f'<body {MARK}="1">{"".join(before[:self.draw.randint(0, 1)])}{self.story()}'
        return f"<title>{self.words(9)}</title><body>{''.join(before)}{self.article()}{''.join(after)}"


def labelled_page(seed: int) -> str:
    """A page whose elements tell by ``data-main`` whether their text belongs to the main text."""
    return _Page(seed).html()
