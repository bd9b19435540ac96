"""Web pages with known main text, composed by rule from common layouts, to train the extraction on.

Texts are random syllables, so that a model learns from layout and form, not from words.
"""

from __future__ import annotations

import random

#: Names that pages give to the parts around an article, by part.
AROUND = {
    "nav": "nav navigation menu navbar breadcrumb breadcrumbs topnav toc pagination pager",
    "header": "header masthead topbar branding logo",
    "footer": "footer copyright colophon legal",
    "aside": "sidebar aside widget related recommended trending popular more",
    "ad": "ad ads advert advertisement adverts sponsored sponsor promo promotion banner",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay warning disclaimer paywall",
    "form": "form newsletter subscribe signup login search",
    "comments": "comments comment replies reply discussion respond disqus",
    "share": "share social sharing tags toolbar",
}
BODY_NAMES = "content post entry article story body text main page blog".split()
SYLLABLES = "ba che do fi gu ha je ko li mu na pe ri so tu va we xi yo zu ün é ß 中 да".split()


class Composer:
    def __init__(self, seed: int) -> None:
        self.r = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.r
        out = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(int(least * (most / least) ** r.random()))]
        text = " ".join(out)
        text = r.choice([str, str, str.capitalize, str.capitalize, str.upper])(text)
        return text + r.choice(["", ".", ".", ".", "!", "?"])

    def around(self, part: str) -> str:
        """A part of a page that isn't main text."""
        r = self.r
        name = r.choice(AROUND[part].split())
        tag = part if part in ("nav", "header", "footer", "aside", "form") and r.random() < 0.6 else r.choice(["div", "div", "section", "aside"])
        named = f' {r.choice(["class", "class", "id"])}="{name}{r.choice(["", "-box", " wide", "_1"])}"' if tag in ("div", "section") or r.random() < 0.4 else ""
        if part in ("nav", "share") or part in ("aside", "footer", "header") and r.random() < 0.5:
            inner = "<ul>" + "".join(f'<li><a href="#">{self.words(1, 5)}</a></li>' for _ in range(r.randint(1, 7))) + "</ul>"
        elif part == "form":
            inner = f"<p>{self.words(2, 20)}</p><input name=q><button>{self.words(1, 3)}</button>"
        elif part == "comments":
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(f"<div class=comment><p>{self.words(1, 60)}</p></div>" for _ in range(r.randint(1, 5)))
        else:
            inner = r.choice(["{}", "<p>{}</p>", "<h2>{}</h2><p>{}</p>", "<p>{}</p><p>{}</p>"])
            while "{}" in inner:
                inner = inner.replace("{}", ("&copy; " if part == "footer" and r.random() < 0.5 else "") + self.words(1, 50), 1)
        return f"<{tag}{named}>{inner}</{tag}>"

    def main(self) -> str:
        """An article; its blocks begin with a mark that ``labelled`` takes off."""
        r = self.r
        text = lambda least, most: f"\x01{self.words(least, most)}"
        title = f"<h1>{text(1, 14)}</h1>"
        parts = [f"<header>{title}</header>" if r.random() < 0.15 else title if r.random() < 0.9 else ""]
        for _ in range(r.randint(1, 9)):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p>{text(1, 120)}</p>")
            elif kind < 0.82:
                parts.append(f"<h2>{text(1, 8)}</h2><p>{text(2, 90)}</p>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{text(1, 25)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote>{text(3, 50)}</blockquote>")
            elif kind < 0.95:
                parts.append(f"<table><tr><td>{text(1, 6)}</td><td>{text(1, 6)}</td></tr></table>")
            else:
                parts.append(self.around(r.choice(["ad", "aside", "form", "share", "notice"])))
        if r.random() < 0.2:
            parts.append(self.around(r.choice(["comments", "share", "footer"])))
        if r.random() < 0.35:  # what belongs to the article may stand in further boxes
            box, at = r.choice(["div", "div", "section"]), r.randint(0, 1)
            own = r.choice(["", f' class="{r.choice(BODY_NAMES)}"', f' class="{r.choice(BODY_NAMES)}-{r.choice(BODY_NAMES)}"'])
            parts = [*parts[:at], f"<{box}{own}>", *parts[at:], f"</{box}>"]
        name = f' class="{r.choice(BODY_NAMES)}{r.choice(["", "-body", " wide"])}"'
        before, after = r.choice([("<article>", "</article>")] * 4 + [("<main>", "</main>"), ("<main><article>", "</article></main>"), (f"<div{name}>", "</div>"), (f"<div{name}>", "</div>"), ("<div>", "</div>"), ("", "")])
        return before + "".join(parts) + after

    def page(self) -> str:
        r = self.r
        before = [self.around(x) for x in ("notice", "header", "nav", "ad", "form", "aside") if r.random() < 0.4]
        after = [self.around(x) for x in ("share", "comments", "aside", "ad", "form", "notice", "footer") if r.random() < 0.4]
        inner = "".join([*before, self.main(), *after])
        return f"<body>{inner}</body>" if r.random() < 0.8 else f"<body><div class=wrapper>{inner}</div></body>"


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    """Pages in which a block of main text begins with the character U+0001."""
    composer = Composer(seed)
    return [composer.page() for _ in range(n)]
