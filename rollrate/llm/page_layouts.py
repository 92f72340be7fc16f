"""Made-up page layouts that teach the main-text model which parts of a page
are its article. Tags, class names and sizes vary; every element says in
``data-main`` whether it belongs to the article (or holds it)."""

from __future__ import annotations

import numpy as np

# (tag, class or id values) of the parts around an article.
AROUND = {
    "menu": (["nav", "ul", "div"], "menu navbar navigation nav topnav breadcrumbs site-menu tabs pagination".split()),
    "header": (["header", "div"], "header masthead banner top site-header logo branding".split()),
    "footer": (["footer", "div"], "footer bottom site-footer copyright legal colophon".split()),
    "side": (["aside", "div", "section"], "sidebar aside widget related recommended popular trending links side-column rail".split()),
    "notice": (["div", "section", "p", "aside"], "cookie-notice cookie-banner consent gdpr notice alert message popup modal overlay privacy".split()),
    "advert": (["div", "aside", "section", "p"], "ad ads advert advertisement sponsored promo promotion adsbygoogle sponsor commercial".split()),
    "form": (["form", "div"], "newsletter signup subscribe search login contact-form register".split()),
    "comments": (["section", "div", "ol", "ul"], "comments comment-list responses replies discussion disqus reader-comments".split()),
    "share": (["div", "ul"], "share social sharing follow-us buttons tools".split()),
}
HOLDERS = ["article", "main", "div", "section", "td"]
HOLDING = "content article post post-body entry-content story story-body main main-content text body page article-body".split()


def layout(random: np.random.Generator) -> str:
    """One random page."""
    pick = lambda options: options[random.integers(len(options))]
    words = lambda low, high: " ".join(["lorem"] * int(random.integers(low, high)))

    def named(tag: str, names: list[str], main: int) -> str:
        attribute = pick(["class", "id", ""]) if tag not in ("div", "section", "td") else pick(["class", "id"])
        return f'<{tag} data-main="{main}"' + (f' {attribute}="{pick(names)}">' if attribute else ">")

    def around(kind: str) -> str:
        tags, names = AROUND[kind]
        tag = pick(tags)
        if tag in ("div", "section", "p", "ul", "ol", "aside") or random.random() < 0.3:
            opened = f'<{tag} data-main="0" {pick(["class", "id"])}="{pick(names)}">' if tag not in ("aside",) or random.random() < 0.7 else '<aside data-main="0">'
        else:
            opened = f'<{tag} data-main="0">'
        if kind in ("menu", "share") or kind in ("side", "footer") and random.random() < 0.5:
            items = "".join(f"<li><a href='/'>{words(1, 4)}</a></li>" for _ in range(random.integers(2, 12)))
            inner = items if tag in ("ul", "ol") else f"<ul>{items}</ul>"
        elif kind == "comments":
            inner = (f"<h3>{words(1, 3)}</h3>" if random.random() < 0.5 else "") + "".join(
                f'<{pick(["div", "li", "article"])} class="{pick(["comment", "reply", "comment-body"])}"><p>{words(2, 80)}</p></div>' for _ in range(random.integers(1, 6))
            )
        elif kind == "form":
            inner = f"<label>{words(1, 5)}</label><input name='q'><button>{words(1, 3)}</button>"
        else:
            inner = pick([words(1, 60), f"<p>{words(2, 60)}</p>", f"<p>{words(2, 30)} <a href='/'>{words(1, 4)}</a></p>"])
        return f"{opened}{inner}</{tag}>"

    longest = pick([8, 40, 150, 150])

    def block() -> str:
        kind = random.random()
        if kind < 0.7:
            return f"<p>{words(1, longest)}</p>"
        if kind < 0.78:
            return f"<h2>{words(1, 9)}</h2>"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{words(1, 20)}</li>" for _ in range(random.integers(2, 6))) + "</ul>"
        if kind < 0.9:
            return f"<p>{words(3, 40)} <a href='/'>{words(1, 5)}</a> {words(1, 20)}</p>"
        if kind < 0.93:
            return f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>"
        return pick(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>", "<figure><figcaption>{}</figcaption></figure>"]).format(words(2, 50))

    blocks = [block() for _ in range(random.integers(1, pick([2, 4, 16, 16])))]
    for _ in range(random.integers(0, 3)):
        blocks.insert(int(random.integers(len(blocks) + 1)), around(pick(["advert", "share", "side", "form", "notice", "comments"])))
    holder = pick(HOLDERS)
    opened = named(holder, HOLDING, 1)
    article = f"{opened}<h1>{words(1, 12)}</h1>{''.join(blocks)}</{holder}>"
    kinds = list(AROUND)
    before = "".join(around(pick(kinds)) for _ in range(random.integers(0, 4)))
    after = "".join(around(pick(kinds)) for _ in range(random.integers(0, 4)))
    page = f"{before}{article}{after}"
    if random.random() < 0.4:
        page = f'<div data-main="1" {pick(["class", "id"])}="{pick(["wrapper", "container", "page", "site", "layout"])}">{page}</div>'
    return f'<html><head><title data-main="0">{words(1, 12)}</title></head><body data-main="1">{page}</body></html>'
