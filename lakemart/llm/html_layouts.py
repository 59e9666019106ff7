"""Invented, labelled pages from which the main-text model learns.

A page is built from the parts that sites are made of.  Parts of the article are
marked by a ``data-main`` attribute, which the model's features don't see.
Names and tags are often left out or misleading, so that structure counts too.
"""

from __future__ import annotations

import random

_NAMES = {
    "main": "article content post entry main story body text page column center".split(),
    "nav": "nav navigation navbar menu breadcrumb breadcrumbs tabs toc links pagination pager".split(),
    "head": "header masthead banner top logo branding site".split(),
    "foot": "footer bottom copyright legal colophon credits".split(),
    "side": "sidebar aside widget related recommended popular trending tags archive teaser more".split(),
    "note": "cookie consent notice alert gdpr popup modal overlay privacy message".split(),
    "ad": "ad ads advert advertisement sponsored promo promotion banner sponsor".split(),
    "form": "form newsletter subscribe signup login search contact".split(),
    "talk": "comment comments discussion reply replies respond thread disqus reviews".split(),
    "share": "share social follow buttons".split(),
}
_SYLLABLES = "an ber co den el fi gar hol in jo ka lu men nor ou pel que ri sta ton ur vel wi xa yo zen".split()


class _Writer:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        found = ["".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) + r.choice(["", "", "", "", ",", "."]) for _ in range(r.randint(low, high))]
        return " ".join(found).capitalize() + r.choice([".", ".", ""])

    def name(self, kind: str, always: bool = False) -> str:
        if not always and self.r.random() < 0.25:
            return ""
        words = self.r.sample(_NAMES[kind], 1) + self.r.choices(["", "box", "wrap", "inner", "item", "block"], k=1)
        return f' {self.r.choice(["class", "class", "id"])}="{self.r.choice("-_ ").join(w for w in words if w)}"'

    def links(self, low: int, high: int, tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/x">{self.words(1, 5)}</a></{tag}>' for _ in range(self.r.randint(low, high)))

    def article(self) -> str:
        r, mark = self.r, " data-main"
        parts = [f"<h1{mark}>{self.words(1, 14)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14, 22])):
            kind = r.random()
            if kind < 0.72:
                inner = self.words(*r.choice([(1, 4), (5, 30), (30, 120)]))
                if r.random() < 0.2:
                    inner = inner.replace(" ", ' <a href="/y">', 1) + "</a>"
                parts.append(r.choice([f"<p{mark}>{inner}</p>"] * 4 + [f"<p{mark}><b>{inner}<br>", f"<div{mark}>{inner}</div>"]))
            elif kind < 0.8:
                parts.append(f"<h{r.choice('23')}{mark}>{self.words(1, 8)}</h2>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li{mark}>{self.words(2, 25)}</li>" for _ in range(r.randint(2, 7))) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<blockquote><p{mark}>{self.words(8, 50)}</p></blockquote>")
            elif kind < 0.97:
                parts.append("<table>" + "".join(f"<tr><td{mark}>{self.words(1, 3)}</td><td{mark}>{self.words(1, 3)}</td></tr>" for _ in range(r.randint(2, 6))) + "</table>")
            else:
                parts.append(f"<pre{mark}>{self.words(5, 40)}</pre>")
        if r.random() < 0.12:
            parts.insert(r.randint(1, len(parts)), self.part(r.choice(["ad", "share", "side", "form"])))
        return "".join(parts)

    def part(self, kind: str) -> str:
        r = self.r
        tag = {"nav": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form", "talk": "section"}.get(kind, "div")
        plain = r.random() < 0.4
        tag = r.choice(["div", "div", "section"]) if plain else tag
        name = self.name(kind, always=plain or tag in ("div", "section"))
        if kind in ("nav", "share"):
            inner = r.choice(["<ul>" + self.links(2, 12) + "</ul>", self.links(2, 9, "span"), self.links(2, 8, "div")])
        elif kind == "head":
            inner = f"<div>{self.words(1, 4)}</div>" + (f"<p>{self.words(2, 12)}</p>" if r.random() < 0.5 else "")
        elif kind == "foot":
            inner = r.choice([f"&copy; {self.words(1, 12)} &middot; {self.words(3, 15)}", f"<p>{self.words(3, 25)}</p><ul>{self.links(2, 8)}</ul>"])
        elif kind == "side":
            inner = f"<h3>{self.words(1, 4)}</h3>" + r.choice(["<ul>" + self.links(3, 10) + "</ul>", "".join(f"<div><h4>{self.words(2, 8)}</h4><p>{self.words(6, 30)}</p></div>" for _ in range(r.randint(1, 5)))])
        elif kind == "form":
            inner = f'<p>{self.words(2, 18)}</p><label>{self.words(1, 3)}</label><input name="q"><button>{self.words(1, 2)}</button>'
        elif kind == "talk":
            item = lambda: f"<div{self.name('talk')}><div>{self.words(1, 3)}</div><p>{self.words(2, 70)}</p></div>"
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(item() for _ in range(r.randint(1, 8)))
        else:
            inner = r.choice([self.words(2, 30), f"<p>{self.words(3, 45)}</p>"])
        return f"<{tag}{name}>{inner}</{tag}>"

    def page(self) -> str:
        r = self.r
        shell = r.choice(["article", "article", "main", "div", "div", "section"])
        body = f"<{shell}{self.name('main')}>{self.article()}</{shell}>"
        for _ in range(r.choice([0, 0, 1, 2])):
            body = f"<div{self.name('main')}>{body}{self.part('talk') if r.random() < 0.2 else ''}</div>"
        before = [self.part(k) for k in ("head", "nav", "note", "ad", "nav", "form", "side") if r.random() < 0.45]
        after = [self.part(k) for k in ("share", "ad", "talk", "side", "form", "foot", "note") if r.random() < 0.45]
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>"


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` pages, the same ones for the same seed."""
    return [_Writer(seed * 1_000_003 + i).page() for i in range(count)]
