"""Labelled web pages that the main-text model learns from.

The pages are made up: layouts of the common kinds, filled with invented words.
Elements marked ``data-main`` hold the main text, except for what elements
marked ``data-other`` inside them hold. ``{s}`` stands for a few words,
``{p}`` for a paragraph, ``{t}`` for a title and ``{l}`` for a list of links.
"""

from __future__ import annotations

import random

HEAD = "<!DOCTYPE html><html><head><title>{t}</title><style>p{{margin:0}}</style><script>var a='{s}';</script></head><body>"

LAYOUTS = (
    '<nav><ul>{l}</ul></nav><div class="ad">{s}.</div><article data-main><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{s}.</p></article><footer>&copy; {s} &middot; {p}</footer></body></html>',
    '<nav><ul>{l}</ul></nav><div class="ad">{p}</div><article data-main><h1>{t}</h1><p><b>{s}.<br><p>{p}</p><p>{s}</p></article><footer>&copy; {s}</footer>',
    '<header><a href="/">{s}</a><nav>{l}</nav></header><main data-main><h1>{t}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul><p>{p}</p></main><aside><h3>{s}</h3><ul>{l}</ul><p>{p}</p></aside><footer><p>{s}</p><ul>{l}</ul></footer></body></html>',
    '<div id="cookie-notice"><p>{p}</p><button>{s}</button></div><div class="menu">{l}</div><div class="content" data-main><h1>{t}</h1><p>{p}</p><blockquote>{p}</blockquote><p>{p}</p></div><div class="sidebar"><h3>{s}</h3><p>{p}</p></div><div class="footer">{s}</div></body></html>',
    '<div class="header"><h2>{s}</h2></div><article data-main><h1>{t}</h1><p>{p}</p><div class="ad" data-other>{s}.</div><p>{p}</p><p>{p}</p></article><section class="comments"><h2>{s}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p><p>{s}</p></div><form><label>{s}</label><textarea>{s}</textarea><button>{s}</button></form></section></body></html>',
    '<nav>{l}</nav><article data-main><header><h1>{t}</h1></header><p>{s}.</p><p>{p}</p><form data-other class="newsletter"><p>{p}</p><label>{s}</label><button>{s}</button></form><p>{p}</p><aside data-other class="related"><h3>{s}</h3>{l}</aside><p>{s}.</p></article><footer><p>{p}</p></footer></body></html>',
    '<div class="banner">{p}</div><div id="nav">{l}</div><div id="main"><div class="post" data-main><h1>{t}</h1><p>{p}</p><table><tr><td>{s}</td><td>{s}</td></tr></table><pre>{s}</pre><p>{p}</p></div><div class="share" >{l}</div><ol class="comments"><li>{p}</li><li>{p}</li></ol></div><div id="footer"><p>{s}</p></div>',
    '<header><h1>{s}</h1><p>{s}</p></header><nav>{l}</nav><main><article data-main><h2>{t}</h2><p>{p}</p><p>{p}</p><figure><figcaption>{s}.</figcaption></figure></article><section id="comments"><p>{p}</p><p>{p}</p></section></main><aside class="sidebar"><p>{p}</p></aside><footer>{l}</footer></body></html>',
    '<div role="alert" class="notice">{p}</div><nav class="breadcrumb">{l}</nav><article data-main><h1>{t}</h1><p>{s}</p><p>{s}.</p><p>{s}.</p><p>{p}</p></article><div class="advert"><p>{p}</p></div><div class="sponsor">{s}</div></body></html>',
    '<form class="search"><label>{s}</label></form><div class="article-body" data-main><h1>{t}</h1><p>{p} <a href="#">{s}</a> {p}</p><p>{p}</p><ol><li>{p}</li><li>{p}</li></ol></div><div class="related">{l}</div><div class="comment-list"><p>{p}</p></div><footer>{p}</footer></body></html>',
    '<table><tr><td class="menu">{l}</td><td data-main><h1>{t}</h1><p>{p}</p><p>{p}</p></td></tr></table><div class="copyright">&copy; {s}</div></body></html>',
    '<p data-main>{p}</p><p data-main>{p}</p><p data-main>{s}.</p></body></html>',
    # Pages whose tags and class words do not tell the main text.
    '<div><a href="/">{s}</a></div><div><ul>{l}</ul></div><div><div data-main><h1>{t}</h1><p>{p}</p><p>{p}</p></div></div><div><p>&copy; {s}</p></div></body></html>',
    '<section data-main><h2>{t}</h2><p>{p}</p><p>{p}</p><p>{p}</p></section></body></html>',
    '<div data-main><h1>{t}</h1><p>{p}</p><p>{p}</p></div></body></html>',
    '<div><ul>{l}</ul></div><section data-main><h1>{t}</h1><div>{p}</div><div>{p}</div><div>{p}</div></section><div><ul>{l}</ul></div></body></html>',
    '<div><ul>{l}</ul></div><div><div data-main><h2>{t}</h2><p>{p}</p><p>{p}</p></div></div><div class="footer"><p>{s}. {s}.</p></div></body></html>',
)

_SYLLABLES = "an be cor da el fi gan ho in jo ka lu mer no os pi qua ri sta tem ur ven wi xo yal zu é ñor ü ção".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _sentences(rng: random.Random) -> str:
    return " ".join(_words(rng, 3, 20) + "." for _ in range(rng.randint(1, 8)))


def labelled_pages(per_layout: int = 25, seed: int = 1) -> list[str]:
    """HTML of every layout, each filled ``per_layout`` times."""
    rng = random.Random(seed)
    fill = {
        "{s}": lambda: _words(rng, 1, 7),
        "{t}": lambda: _words(rng, 2, 12) + rng.choice(["", "."]),
        "{p}": lambda: _sentences(rng),
        "{l}": lambda: "".join(f'<li><a href="/">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7))),
    }
    pages = []
    for layout in LAYOUTS * per_layout:
        page = HEAD.replace("{{", "{").replace("}}", "}") + layout
        for mark, text in fill.items():
            while mark in page:
                page = page.replace(mark, text(), 1)
        pages.append(page)
    return pages
