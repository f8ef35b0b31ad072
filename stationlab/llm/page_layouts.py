"""Example pages whose parts are known, to train the main-text model on.

Pages are put together at random from the parts that sites are made of. The words are
invented; only the markup around them, their amounts and their punctuation matter.
"""

from __future__ import annotations

import random

ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', "<div>{}</div>",
    '<div id="main"><div class="post-body">{}</div></div>', '<section class="story">{}</section>',
    '<main><article class="entry">{}</article></main>', '<div class="page"><article>{}</article></div>',
)
# Articles straight in the body, where text may have no element around it.
BARE = ("{}", "<hr>{}", "{}<hr>", "<hr>{}<hr>")
# Each takes links, then sentences, in place of its two kinds of marks.
AROUND = (
    "<nav><ul>@</ul></nav>", '<div class="menu">@</div>', '<ul class="breadcrumbs">@</ul>',
    "<header><h1>#</h1>@</header>", '<div class="banner">#</div>', '<div id="topbar">@#</div>',
    "<footer>#@</footer>", "<footer><p>#</p></footer>", '<div class="footer"><p>#</p>@</div>',
    "<aside>#<ul>@</ul></aside>", '<div class="sidebar"><h3>#</h3><ul>@</ul></div>', "<aside><p>##</p></aside>",
    '<div class="ad">#</div>', '<div class="sponsored"><p>#</p></div>', '<section class="promo">##</section>',
    '<div class="cookie-notice"><p>#</p></div>', '<div id="consent">##</div>', '<div class="alert">#</div>',
    '<form action="/s">#<input name="q"><button>#</button></form>', '<div class="newsletter"><p>#</p></div>',
    '<div class="related"><h2>#</h2><ul>@</ul></div>', '<div class="social-share">@</div>',
    '<section class="comments"><h2>#</h2>%</section>', '<div id="comments">%</div>',
    '<ol class="comment-list"><li><p>###</p></li><li><p>##</p></li></ol>',
)
LINK_LISTS = 0.3  # how many articles hold a list of links, such as their sources
AROUND_BARE = ("<hr>@<hr>", "<hr>@#<hr>")  # only for the body itself


def _sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(words)]
    return " ".join(w + "," * (rng.random() < 0.08) for w in made) + rng.choice("...!?") * (rng.random() < 0.9)


def _links(rng: random.Random, tag: str) -> str:
    """Links of a few words, each in an element of its own."""
    return "".join(f'<{tag}><a href="/">{_sentence(rng, rng.randint(1, 4))}</a></{tag}>' for _ in range(rng.randint(2, 12)))


def _around(rng: random.Random, shapes: tuple[str, ...] = AROUND) -> str:
    filled = []
    for c in rng.choice(shapes):
        if c == "@":
            c = _links(rng, rng.choice(("li", "li", "span")))
        elif c == "#":
            c = _sentence(rng, rng.randint(1, 20)) + " "
        elif c == "%":
            c = "".join(
                f"<div><p>{_sentence(rng, rng.randint(3, 60))}</p></div>" for _ in range(rng.randint(1, 8))
            )
        filled.append(c)
    return "".join(filled)


def _article(rng: random.Random, bare: bool) -> str:
    parts = []
    if rng.random() < 0.8:
        headline = f"<h1>{_sentence(rng, rng.randint(1, 10))}</h1>"
        parts.append(headline if bare or rng.random() < 0.7 else f"<header>{headline}</header>")
    for _ in range(int(rng.expovariate(rng.choice((0.1, 1)))) + 1):
        text = " ".join(_sentence(rng, rng.randint(1, 18)) for _ in range(int(rng.expovariate(rng.choice((0.3, 2)))) + 1))
        tag = rng.choices(("p", "h2", "blockquote", "li", "pre", "td"), (30, 3, 1, 2, 1, 1))[0]
        shape = {"li": "<ul><li>{0}</li><li>{0}</li></ul>", "td": "<table><tr><td>{0}</td></tr></table>"}
        if bare and rng.random() < 0.6:
            parts.append(text + rng.choice(("", "<hr>", "<br><br>")))
        else:
            parts.append(shape.get(tag, f"<{tag}>{{0}}</{tag}>").format(text))
    if not bare and rng.random() < LINK_LISTS:
        links = rng.choice(("<ul>{}</ul>", "<ol>{}</ol>")).format(_links(rng, "li"))
        parts.insert(rng.randint(min(2, len(parts)), len(parts)), links)
    return "".join(parts)


def example_page(rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A page and the ranges of its source that are not part of the article."""
    bare = rng.random() < 0.4
    most = 0 if bare and rng.random() < 0.5 else 4
    before, after = ([_around(rng, AROUND + AROUND_BARE) for _ in range(rng.randint(0, most))] for _ in range(2))
    inside = [_around(rng)] if rng.random() < 0.3 else []
    opening, closing = rng.choice(BARE if bare else ARTICLES).split("{}")
    source, unwanted = "<html><body>", []
    for part, wanted in (
        *((p, False) for p in before), (opening + _article(rng, bare), True), *((p, False) for p in inside),
        (closing, True), *((p, False) for p in after),
    ):
        if not wanted:
            unwanted.append((len(source), len(source) + len(part)))
        source += part
    return source + "</body></html>", unwanted
