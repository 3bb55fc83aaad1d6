"""Labelled pages from which the main-text model learns, put together from common parts.

The pages are made up for training.  In them, the attribute ``main`` marks an
element as main text and ``off`` as anything else; the elements inside follow.
"""

from __future__ import annotations

import random

#: Elements that hold the main text: tag and class names.
MAIN = [
    "article", "article", "article", "main", "main", "article post", "article story", "article entry", "div article", "div article body",
    "div content", "div main", "div main content", "div post", "div post content", "div entry content", "div story", "div text", "section article", "body",
]
#: Other parts by what they contain: links, short texts or prose.
LINKS = ["nav", "nav", "nav menu", "nav navbar", "div menu", "div nav", "div navigation", "div breadcrumb", "ul menu", "div related", "div social share",
         "div tags", "aside related", "div pagination", "header", "header header", "div header top"]
SHORT = ["footer", "footer", "footer footer", "div footer", "div copyright", "header", "header site header", "div header", "form", "form search", "form newsletter",
         "div newsletter subscribe", "div login", "div ad", "div ads", "div advert", "div advertisement", "div sponsor", "div banner", "div cookie", "div hidden"]
PROSE = ["aside", "aside sidebar", "div sidebar", "div widget", "div ad", "div ads", "div advert", "div promo", "div sponsored", "div cookie notice", "div notice",
         "div consent", "div popup modal", "div disclaimer legal", "form", "section comments", "div comments", "section reader comments", "div comment list",
         "div discussion", "div responses replies", "div disqus thread", "div thread", "section respond", "div reviews feedback", "ol comments", "ul comment list", "footer"]


def _element(kind: str, mark: str, inside: str) -> str:
    tag, *names = kind.split()
    return f'<{tag} class="{" ".join(names)}" {mark}>{inside}</{tag}>'


def labelled_page(pick: random.Random) -> str:
    """One page: main text among other parts, some of them inside it."""
    words = lambda least, most: " ".join(["stone"] * pick.randint(least, most))
    prose = lambda: words(1, 6) if pick.random() < 0.25 else words(7, 120)

    def other(inside_main: bool) -> str:
        kind = pick.choice(pick.choice([SHORT, PROSE, PROSE, LINKS] if inside_main else [LINKS, LINKS, SHORT, PROSE]))
        tag = kind.split()[0]
        if kind in LINKS:
            items = [f"<a href=x>{words(1, 6)}</a>" for _ in range(pick.randint(1, 8))]
            inside = "".join(f"<li>{x}</li>" for x in items)
            return _element(kind, "off", inside if tag == "ul" else f"<ul>{inside}</ul>" if pick.random() < 0.6 else " ".join(items))
        if kind in SHORT:
            return _element(kind, "off", f"<p>{words(1, 9)}</p>" if pick.random() < 0.5 else words(1, 9))
        if any(x in kind for x in ("comment", "replies", "discussion", "thread", "respond", "feedback")):
            title = pick.choice(["h2", "h3", "h4"])
            item = {"ol": "li", "ul": "li"}.get(tag, pick.choice(["div", "article", "p"]))
            inside = "".join(f'<{item} class="{pick.choice(["comment", "reply", ""])}">{prose()}</{item}>' for _ in range(pick.randint(1, 6)))
            return _element(kind, "off", (f"<{title}>{words(1, 3)}</{title}>" if item != "li" else "") + inside)
        return _element(kind, "off", f"<p>{prose()}</p>" * pick.randint(1, 3) if pick.random() < 0.6 else prose())

    def linked(text: str, share: float) -> str:
        return f"<a href=x>{text}</a>" if pick.random() < share else text

    def part() -> str:
        kind = pick.random()
        if kind < 0.72:
            return f"<p>{linked(prose(), 0.1)}</p>"
        if kind < 0.80:
            return f"<h2>{words(1, 8)}</h2>"
        if kind < 0.88:
            tag, share = pick.choice(["ul", "ol"]), pick.choice([0, 0.2, 1])
            return f"<{tag}>" + "".join(f"<li>{linked(words(1, 20), share)}</li>" for _ in range(pick.randint(1, 6))) + f"</{tag}>"
        if kind < 0.92:
            return f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>"
        tag = pick.choice(["blockquote", "pre", "figure", "section", "div"])
        return f"<{tag}>{prose()}</{tag}>" if pick.random() < 0.5 else f"<{tag}><p>{prose()}</p></{tag}>"

    parts = [part() for _ in range(pick.randint(1, 14))]
    for _ in range(pick.choice([0, 0, 0, 1, 1, 2])):
        parts.insert(pick.randint(0, len(parts)), other(True))
    heading = f"<h1>{words(1, 10)}</h1>" if pick.random() < 0.85 else ""
    holder = pick.choice(MAIN)
    if holder == "body":
        return f"<body main>{heading}{''.join(parts)}</body>"
    main = _element(holder, "main", heading + "".join(parts))
    if pick.random() < 0.3:
        main = f'<div class="{pick.choice(["wrapper", "container", "page", ""])}">{main}{other(False) if pick.random() < 0.5 else ""}</div>'
    before, after = ["".join(other(False) for _ in range(pick.randint(0, 3))) for _ in range(2)]
    return f"<body off>{before}{main}{after}</body>"


def labelled_pages(count: int = 1000, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    return [labelled_page(pick) for _ in range(count)]
