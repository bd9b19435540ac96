"""Leaf blocks of web pages: the stretches of text between block elements, with what surrounds them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose whole content isn't text of the page.
SKIPPED = {x: re.compile(rf"</{x}(?=[\s/>])", re.I) for x in ("script", "style", "title", "template", "noscript", "svg", "iframe", "object")}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("br hr img input meta link area base col embed source track wbr".split())
#: An element that begins ends an open one of the first kind, unless one of the second kind was opened since.
ENDS = {"li": ("li", ("ul", "ol", "menu")), "td": ("td", ("table",)), "th": ("td", ("table",)), "tr": ("tr", ("table",)), "dt": ("dd", ("dl",)), "dd": ("dt", ("dl",)), "option": ("option", ("select",))}
BODIES = ("article", "main")


@dataclass(frozen=True)
class Block:
    text: str
    around: frozenset[str]  # tags of the elements around it, and words of their class, id and role
    linked: float  # share of characters inside links


class _Open:
    """Open elements, each with all that surrounds its text."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, frozenset[str]]] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def around(self) -> frozenset[str]:
        return self.stack[-1][1] if self.stack else frozenset()

    def begin(self, tag: str, attributes: str) -> None:
        own = {f"in {tag}"}
        if attributes:
            own |= {f"named {w.lower()}" for found in NAMES.findall(attributes) for w in WORD.findall("".join(found))}
        own |= {f"in {tag} of {body}" for body in BODIES if self.places[body]}
        around = self.around()
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, around if own <= around else around | own))

    def end(self, tag: str, unless: tuple[str, ...] = ()) -> None:
        at = self.places[tag]
        if at and all(not self.places[x] or self.places[x][-1] < at[-1] for x in unless):
            for name, _ in self.stack[(place := at[-1]) :]:
                self.places[name].pop()
            del self.stack[place:]


def page_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order. Character references are decoded and white space is one blank.

    Takes time in proportion to the page's length, also for pages full of tags that never end.
    """
    blocks: list[Block] = []
    open_, parts, linked = _Open(), [], 0
    quotes, never_ending = True, set()

    def flush() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append(Block(text, open_.around(), min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            linked += len(parts[-1]) if open_.places["a"] else 0

    at = 0
    while (start := html.find("<", at)) >= 0:
        add(html[at:start])
        after = html[start + 1 : start + 2]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        if not (after in ("!", "?", "/") or after.isalpha() and after.isascii()):
            add("<")
            at = start + 1
            continue
        found = TAG.match(html, start) if quotes else None
        if not found:
            # No tag by the rules: it ends at the next ">". One unclosed quote ends all care for quotes.
            quotes &= after in ("!", "?") or html.startswith("</", start)
            end = html.find(">", start)
            if end < 0:
                at = len(html)
                break
            found = re.match(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", html[start : end + 1])
            at = end + 1
            if not found:
                continue
        else:
            at = found.end()
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag == "br":
            add(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                open_.end("a")
                if not closing:
                    open_.begin("a", "")
            continue
        if tag in SKIPPED:
            if not closing and tag not in never_ending:
                end = SKIPPED[tag].search(html, at)
                if end:
                    at = end.start()
                elif tag in ("script", "style"):
                    at = len(html)
                else:
                    never_ending.add(tag)
            continue
        flush()
        if closing:
            open_.end(tag)
        elif tag not in VOID:
            open_.end("p")
            if tag in ENDS:
                open_.end(*ENDS[tag])
                open_.end(tag, ENDS[tag][1])
            open_.begin(tag, attributes)
    add(html[at:])
    flush()
    return blocks
