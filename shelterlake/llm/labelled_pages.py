"""Labelled web pages for training the main-text model.

The pages are made up: known layouts of articles, filled with random words.
Elements that hold main text carry the attribute ``data-main``; the model
never sees it.
"""

from __future__ import annotations

import random

N_PAGES = 600

# Opening and closing tags around an article, as common site software writes them.
WRAPPERS = (
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<div id='content'><div class='entry-content'>", "</div></div>"),
    ("<div class='post-body'>", "</div>"),
    ("<div role='main'><section class='story'>", "</section></div>"),
    ("<table><tr><td class='text'>", "</td></tr></table>"),
    ("<div class='wrapper'>", "</div>"),
    ("", ""),
)
# Names that site software gives to reader comments, and layouts of them; {c} is such a name.
COMMENT_NAMES = (
    "comment comments commentlist commenters disqus thread discussion discuss reply replies respond response responses reactions "
    "feedback talkback guestbook opinions remarks conversation"
).split()
COMMENTS = (
    "<section id='{c}'><h2>{w}</h2><div class='{c}'><b>{w}</b><p>{s} {s}</p></div><div class='{c}'><p>{s}</p></div></section>",
    "<div id='{c}'><p>{s}</p><p>{s} {s}</p></div>",
    "<div class='{c}'>{s}</div><div class='{c}'>{s} {s}</div>",
    "<div class='{c}'><p>{s} {s} {s}</p></div>",
    "<h3>{w}</h3><ol class='{c}'><li><span>{w}</span><p>{s}</p></li><li><span>{w}</span><p>{s} {s}</p></li></ol>",
    "<div id='{c}-{c}'><article class='{c}'><header>{w}</header><p>{s} {s}</p><footer><a href='/r'>{w}</a></footer></article></div>",
    "<table class='{c}'><tr><td><b>{w}</b><br>{w}</td><td><p>{s}</p><p>{s}</p></td></tr></table>",
    "<ul id='{c}'><li class='{c}'>{s}<ul><li class='{c}'>{s}</li></ul></li></ul>",
)
# What surrounds articles: {s} is a sentence, {w} a word or two, {l} a list of links.
BEFORE = (
    "<nav><ul>{l}</ul></nav>",
    "<header><a href='/'>{w}</a><p>{s}</p></header>",
    "<div class='menu'>{l}</div>",
    "<div id='navbar'><ul class='nav'>{l}</ul></div>",
    "<div class='cookie-notice'><p>{s}</p><button>{w}</button></div>",
    "<div class='banner notice'>{s}</div>",
    "<div class='ad'>{s}</div>",
    "<div class='advert'><a href='/x'>{s}</a></div>",
    "<ol class='breadcrumb'>{l}</ol>",
    "<form action='/search'><label>{w}</label><input name='q'><button>{w}</button></form>",
)
AFTER = (
    "<footer>&copy; {w} &middot; {s}</footer>",
    "<footer><p>{s}</p><ul>{l}</ul></footer>",
    "<div id='footer'>{s} <a href='/p'>{w}</a></div>",
    "<aside><h3>{w}</h3><p>{s}</p><ul>{l}</ul></aside>",
    "<div class='sidebar'><h4>{w}</h4><ul>{l}</ul><p>{s}</p></div>",
    "<div class='related'><h3>{w}</h3><ul>{l}</ul></div>",
    "<div class='share'><a href='/t'>{w}</a> <a href='/f'>{w}</a></div>",
    "<form class='newsletter'><p>{s}</p><input name='mail'><button>{w}</button></form>",
    "<div class='ad'>{s}</div>",
)
WITHIN = ("<div class='ad'>{s}</div>", "<aside class='related'><p>{s}</p></aside>", "<div class='share'><a href='/t'>{w}</a></div>")
SYLLABLES = "an ber che da en fo ge hi is ka lo mi na or pe qui ra so ter un ve wa é ß ñ ção".split()


def _words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(n))


def _fill(rnd: random.Random, template: str) -> str:
    while "{" in template:
        links = "".join(f"<li><a href='/{i}'>{_words(rnd, rnd.randint(1, 3))}</a></li>" for i in range(rnd.randint(2, 6)))
        for mark, text in (("{s}", _sentence(rnd)), ("{w}", _words(rnd, rnd.randint(1, 3))), ("{l}", links), ("{c}", rnd.choice(COMMENT_NAMES))):
            template = template.replace(mark, text, 1)
    return template


def _sentence(rnd: random.Random) -> str:
    text = _words(rnd, rnd.randint(3, 25)).capitalize()
    style = rnd.random()
    if style < 0.05:
        return " ".join(w.upper() + "!!" for w in text.split())
    if style < 0.1:
        return " ".join(w + rnd.choice(("%%%", "***", "$$$")) for w in text.split())
    return text + rnd.choice((".", ".", ".", "!", "?", ""))


def _article(rnd: random.Random) -> str:
    parts = [f"<h1 data-main>{_sentence(rnd)}</h1>"] if rnd.random() < 0.8 else []
    for _ in range(rnd.randint(1, 9)):
        kind = rnd.random()
        text = " ".join(_sentence(rnd) for _ in range(rnd.choice((1, 1, 2, 4, 8))))
        if kind < 0.75:
            parts.append(f"<p data-main>{text}</p>")
        elif kind < 0.82:
            parts.append(f"<h2 data-main>{_words(rnd, 3)}</h2>")
        elif kind < 0.88:
            parts.append("<ul data-main>" + "".join(f"<li>{_sentence(rnd)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote data-main>{text}</blockquote>")
        elif kind < 0.95:
            parts.append(f"<pre data-main>{text}</pre>")
        else:
            parts.append(_fill(rnd, rnd.choice(WITHIN)))
    return "".join(parts)


def labelled_pages(n: int = N_PAGES, seed: int = 11) -> list[str]:
    """``n`` different pages, the same ones for the same ``seed``."""
    rnd = random.Random(seed)
    pages = []
    for _ in range(n):
        opening, closing = rnd.choice(WRAPPERS)
        before = [_fill(rnd, t) for t in rnd.sample(BEFORE, rnd.randint(0, 4))]
        after = [_fill(rnd, t) for t in rnd.sample(AFTER, rnd.randint(0, 4))]
        article = _article(rnd)
        if (where := rnd.random()) < 0.4:
            after.insert(rnd.randint(0, len(after)), _fill(rnd, rnd.choice(COMMENTS)))
        elif where < 0.8:
            article += _fill(rnd, rnd.choice(COMMENTS))
        pages.append(f"<html><head><title>{_words(rnd, 4)}</title></head><body>{''.join(before)}{opening}{article}{closing}{''.join(after)}</body></html>")
    return pages
