"""Leaf blocks of an HTML page, with the open tags around them; and made-up labelled pages."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html label legend li main nav ol option p pre section select summary table tbody td textarea "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head iframe noscript object script style svg template title".split())
#: All that a head may hold.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that hold whole parts of a page, and those that readers fill in or press.
PARTS = frozenset("article aside body div footer form header main nav section td".split())
FIELDS = frozenset("button input select textarea".split())
#: Characters per field up to which a part is taken up by its fields.
FIELD_TEXT = 150
#: An opening tag of the first kind ends an open one of the second.
ENDS = {"li": "li", "td": "td", "th": "th", "tr": "tr", "dt": "dd", "dd": "dt", "option": "option"} | dict.fromkeys(BLOCKS - {"li", "td", "th", "tr", "dt", "dd", "option"}, "p")
NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    features: list[str]
    main: bool


class Element(NamedTuple):
    tag: str
    features: tuple[str, ...]
    main: bool
    part: int


class Part(NamedTuple):
    """A part of a page, in the part that holds it, with its characters outside links and its fields."""

    parent: int
    text: int
    fields: int


class PageParser(HTMLParser):
    """Collects the blocks of one page. An element with data-main labels what it holds (1 or 0)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        #: How many open elements have each feature, and how many hide their text.
        self.around: Counter[str] = Counter()
        self.unread = 0
        self.parts = [Part(0, 0, 0)]
        self.blocks: list[tuple[Block, int]] = []
        self.text: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The end tag of a head may be left out.
        if self.open and self.open[-1].tag == "head" and tag not in IN_HEAD or tag == "body":
            self.end("head")
        if tag in BLOCKS:
            self.flush()
            # No drawing holds blocks, so its end tag is missing.
            self.end("svg")
            self.end(ENDS[tag])
        elif tag in ("br", "img"):
            self.text.append(" ")
        given = dict(attrs)
        part = self.open[-1].part if self.open else 0
        if tag in FIELDS and given.get("type") != "hidden":
            self.parts[part] = self.parts[part]._replace(fields=self.parts[part].fields + 1)
        if tag not in VOID:
            if tag in PARTS:
                self.parts.append(Part(part, 0, 0))
                part = len(self.parts) - 1
            features = (f"in {tag}", *(f"named {x.lower()}" for k in ("class", "id", "role") for x in NAME.findall(given.get(k) or "")))
            main = self.open[-1].main if self.open else False
            self.open.append(Element(tag, features, given["data-main"] == "1" if "data-main" in given else main, part))
            self.around.update(features)
            self.unread += tag in UNREAD

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.end(tag)

    def end(self, tag: str) -> None:
        """Close the innermost such element and all in it, but don't look beyond a list, table or section."""
        if f"in {tag}" not in self.around:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                break
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and self.open[k].tag in ("ul", "ol", "table", "div", "section", "article", "dl"):
                return
        for element in self.open[k:]:
            self.unread -= element.tag in UNREAD
            for feature in element.features:
                self.around[feature] -= 1
                if not self.around[feature]:
                    del self.around[feature]
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.end("head")
        if not self.unread:
            self.text.append(data)
            if "in a" in self.around:
                self.linked += len(data)

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            features = [*self.around, "any", f"length {min(len(text).bit_length(), 10)}"]
            part = self.open[-1].part if self.open else 0
            if 2 * self.linked > len(text):
                features.append("mostly links")
            else:
                self.parts[part] = self.parts[part]._replace(text=self.parts[part].text + len(text))
            if text[-1] in ".!?…\"”»:":
                features.append("ends like a sentence")
            self.blocks.append((Block(text, features, self.open[-1].main if self.open else False), part))
        self.text, self.linked = [], 0

    def placed(self) -> list[Block]:
        """All blocks, with features of the parts of the page that they lie in."""
        parents = [part.parent for part in self.parts]
        text, fields = [part.text for part in self.parts], [part.fields for part in self.parts]
        for k in range(len(parents) - 1, 0, -1):
            text[parents[k]] += text[k]
            fields[parents[k]] += fields[k]
        # Parts with more than half of the text lie in each other; the last is the innermost.
        largest = max((k for k, n in enumerate(text) if 2 * n > text[0]), default=0)
        inside = [k == largest for k in range(len(parents))]
        for k in range(1, len(parents)):
            inside[k] |= inside[parents[k]]
        for block, part in self.blocks:
            if inside[part]:
                block.features.append("in the largest part")
            if FIELD_TEXT * fields[part] > text[part]:
                block.features.append("beside fields")
        return [block for block, _ in self.blocks]


def blocks_of(html: str) -> list[Block]:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.placed()


#: Names that sites give to the parts around an article.
AROUND = {
    "menu": "menu nav navigation navbar breadcrumb breadcrumbs topbar tabs",
    "links": "related recommended share social tags pagination more",
    "notice": "cookie consent notice banner alert newsletter subscribe popup",
    "advert": "ad ads advert advertisement sponsored promo sponsor",
    "side": "sidebar side widget aside rail",
    "foot": "footer foot copyright legal bottom",
    "head": "header masthead logo top site",
    "comments": "comments comment replies discussion respond thread disqus",
}
ARTICLE = "content post entry article story body text main"


def labelled_pages(n: int = 400, seed: int = 0) -> Iterator[str]:
    """Made-up pages to train on: an article among menus, adverts, comments and other parts."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))

    def sentences(most: int = 5) -> str:
        return " ".join(words(3, 18).capitalize() + "." for _ in range(pick.randint(1, most)))

    def named(names: str, known: bool = False) -> str:
        """A class or id. Half of all sites use names of their own, which tell a model as little as none."""
        return f' {pick.choice(["class", "id"])}="{pick.choice(names.split())}"' if known or pick.random() < 0.5 else ""

    def part(kind: str, known: bool = False) -> str:
        links = "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(pick.randint(2, 7)))
        inside = {
            "menu": f"<ul>{links}</ul>",
            "links": f"<h3>{words(1, 3)}</h3><ul>{links}</ul>",
            "notice": f"<p>{sentences(2)}</p><button>{words(1, 2)}</button>",
            "advert": pick.choice([sentences(3), f"<p>{sentences(3)}</p>", f'<a href="/">{words(2, 8)}</a>']),
            "side": f"<h3>{words(1, 4)}</h3><p>{sentences(3)}</p><ul>{links}</ul>",
            "foot": f"© {words(1, 3)} · {sentences(2)}",
            "head": pick.choice([words(1, 4), f"<h1>{words(1, 4)}</h1><p>{words(2, 8)}</p>"]),
            "comments": "".join(f"<div><b>{words(1, 2)}</b><p>{sentences()}</p></div>" for _ in range(pick.randint(1, 5))),
        }[kind]
        tag = {"menu": "nav", "side": "aside", "foot": "footer", "head": "header"}.get(kind, "section")
        return pick.choice([f'<{tag} data-main="0">{inside}</{tag}>' if tag != "section" else "", f'<div{named(AROUND[kind], known)} data-main="0">{inside}</div>'])

    def form() -> str:
        tag = pick.choice(["form", "div"])
        return f'<{tag} data-main="0"><label>{words(1, 4)}</label><input><p>{words(2, 9)}</p><button>{words(1, 2)}</button></{tag}>'

    for _ in range(n):
        body = [f"<h1>{words(3, 12)}</h1>"]
        for _ in range(pick.randint(1, 12)):
            item = f"<li>{sentences(2)}</li>"
            body.append(pick.choice([f"<p>{sentences()}</p>"] * 6 + [f"<p><b>{sentences()}<br>", f"<p>{words(1, 2)}.</p>", f"<h2>{words(1, 8)}</h2>", f"<ul>{item * 2}</ul>", f"<blockquote>{sentences()}</blockquote>", f"<table><tr><td>{words(1, 3)}</td></tr></table>", f'<p><a href="/">{words(1, 6)}</a></p>']))
            if pick.random() < 0.06:
                body.append(part(pick.choice(["advert", "links", "notice"]), known=True))
        if pick.random() < 0.2:
            body.append(part("comments", known=True))
        opening = pick.choice(["<article", "<article", "<main", *[f"<div{named(ARTICLE)}"] * 2, f"<section{named(ARTICLE)}"])
        article = f'{opening} data-main="1">{"".join(body)}</{opening[1:].split()[0]}>'
        before = [part(kind) for kind in ("head", "menu", "notice", "advert", "side") if pick.random() < 0.5]
        after = [part(kind) for kind in ("comments", "links", "side", "advert", "foot") if pick.random() < 0.5]
        yield f"<html><body>{''.join(before)}{article}{form() if pick.random() < 0.2 else ''}{''.join(after)}</body></html>"
