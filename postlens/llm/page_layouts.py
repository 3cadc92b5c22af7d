"""Made-up page layouts with known main text, for training the text extractor.

The text blocks come from real pages; the markup around them is drawn here, in many of the ways in
which sites name and arrange articles, menus, notices, adverts, comments and the like.
"""

from __future__ import annotations

from html import escape
from random import Random

from postlens.llm.page_nodes import LABEL

ARTICLES = ("article", 'div class="post-content"', 'div id="content"', "main", 'div class="entry"', 'section class="story"',
            'div class="text"', 'div role="main"', "div", 'div class="article-body"', 'td class="content"')
FRAMES = ('div class="{}"', 'div id="{}"', 'section class="{} box"', 'aside class="{}"', 'div class="site-{}"')
ABOVE = ("header", "banner", "notice", "cookie-notice", "breadcrumb", "ad", "search", "login", "alert")
BELOW = ("comments", "related", "sidebar", "newsletter", "share", "footer", "ads", "promo", "copyright", "widget", "reply")


def _element(opening: str, inside: str) -> str:
    return f"<{opening}>{inside}</{opening.split()[0]}>"


def _links(random: Random, text: str) -> str:
    words = text.split()[:random.randint(3, 12)]
    return "<ul>" + "".join(f'<li><a href="/{i}">{escape(x)}</a></li>' for i, x in enumerate(words)) + "</ul>"


def _frame(random: Random, name: str, blocks: list[str]) -> str:
    texts = [" ".join(random.choice(blocks).split()[:random.randint(3, 60)]) for _ in range(random.randint(1, 4))]
    inside = _links(random, texts[0]) if random.random() < 0.3 else "".join(
        _element("p", escape(x)) if random.random() < 0.6 else escape(x) for x in texts[:1 if random.random() < 0.5 else 4])
    if name in ("newsletter", "search", "login", "reply"):
        inside = _element("form", inside + '<input name="q">')
    return _element(random.choice(FRAMES).format(name), inside)


def draw_page(random: Random, blocks: list[str]) -> str:
    """A page whose main text elements carry the attribute ``LABEL``."""
    paragraphs = [random.choice(blocks) for _ in range(random.choice((1, 2, 4, 8, 15)))]
    marked = [f"<h1 {LABEL}>{escape(paragraphs[0][:80])}</h1>"] if random.random() < 0.8 else []
    for text in paragraphs:
        tag = random.choice(("p", "p", "p", "p", "p", "blockquote", "h2", "div"))
        text = escape(text) if random.random() < 0.9 else f"<b>{escape(text)}<br>"
        marked.append(f"<{tag} {LABEL}>{text}</{tag}>")
    if random.random() < 0.1:
        marked.append(f"<ul {LABEL}>" + "".join(f"<li {LABEL}>{escape(x[:100])}</li>" for x in paragraphs[:5]) + "</ul>")
    if random.random() < 0.4:
        marked.insert(random.randint(1, len(marked)), _frame(random, random.choice(("ad", "related", "newsletter", "share", "promo")), blocks))
    article = _element(random.choice(ARTICLES) + f" {LABEL}", "".join(marked))
    above = [_frame(random, x, blocks) for x in random.sample(ABOVE, random.randint(0, 3))]
    below = [_frame(random, x, blocks) for x in random.sample(BELOW, random.randint(0, 4))]
    menu = _element(random.choice(("nav", 'div class="menu"', "header", 'ul id="nav"')), _links(random, random.choice(blocks)))
    foot = _element(random.choice(("footer", 'div id="footer"')), "&copy; " + escape(random.choice(blocks)[:60]))
    inside = "".join([menu, *above, article, *below, foot][random.random() < 0.1:])
    for _ in range(random.randint(0, 2)):
        inside = _element(random.choice(("div", 'div class="wrapper"', 'div id="page"')), inside)
    return f"<html><head><title>{escape(paragraphs[0][:60])}</title></head><body>{inside}</body></html>"
