"""Made-up pages with a known article, for tables whose markup names none.

Only the layout of the pages matters: which blocks hold sentences, links or
headings and how they are nested.  So their words are all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LABEL = "labelled"  # class of the element that holds the article

ARTICLES = (
    ("<div id=content class={}>", "</div>"), ("<div class={}>", "</div>"), ("<div class='post {}'>", "</div>"),
    ("<section class={}>", "</section>"), ("<table><tr><td class={}>", "</td></tr></table>"), ("<article class={}>", "</article>"),
)
MENUS = (("<nav>", "</nav>"), ("<div class=menu>", "</div>"), ("<div>", "</div>"), ("<div id=sidebar>", "</div>"))
FOOTERS = (("<footer>", "</footer>"), ("<div id=footer>", "</div>"), ("<div class=copyright><p>", "</p></div>"))


def example_pages(n: int) -> Iterator[str]:
    """n pages, the same ones on every call."""
    rng = np.random.default_rng(11)
    pick = lambda options: options[rng.integers(len(options))]

    def sentences(most: int) -> str:
        return " ".join("Word" + " word" * int(rng.integers(2, 18)) + "." for _ in range(rng.integers(1, most + 1)))

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href=x>{'Word ' * int(rng.integers(1, 4))}</a></li>" for _ in range(rng.integers(1, 9))) + "</ul>"

    def part() -> str:
        kind = rng.integers(10)
        if kind == 0:
            return "<h2>Word word</h2>"
        if kind == 1:
            return "<ul>" + f"<li>{sentences(1)}</li>" * int(rng.integers(2, 6)) + "</ul>"
        if kind == 2:
            return f"<blockquote>{sentences(2)}</blockquote>"
        if kind == 3:
            return f"<p>{sentences(2)} <a href=x>Word word</a> {sentences(1)}</p>"
        return f"<p>{sentences(5)}</p>"

    for _ in range(n):
        (start, end), (menu, menu_end), (footer, footer_end) = pick(ARTICLES), pick(MENUS), pick(FOOTERS)
        title = pick(("<h1>Word word word</h1>", "<h2>Word word</h2>", ""))
        loose = rng.random() < 0.2  # text without paragraph elements
        body = "<br><br>".join(sentences(5) for _ in range(rng.integers(1, 6))) if loose else "".join(part() for _ in range(rng.integers(1, 9)))
        article = start.format(LABEL) + title + body + end
        advert = pick(("<div class=ad>Word word word</div>", "<div class=banner><p>Word word word.</p></div>", ""))
        comments = pick((f"<div class=comments><p>{sentences(2)}</p><p>{sentences(2)}</p></div>", "", ""))
        inner = f"{menu}{links()}{menu_end}{advert}{article}{comments}{footer}Word 2000 word word{footer_end}"
        yield f"<html><body>{pick(('<div>{}</div>', '{}')).format(inner)}</body></html>"
