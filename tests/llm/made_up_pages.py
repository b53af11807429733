"""Generate synthetic HTML pages in several markup styles, along with their expected article text blocks."""

from __future__ import annotations

import random

from tests.llm.support import make_prose

STYLES = ("landmarks", "named", "meaningless", "nameless", "table")
LANDMARK_TAGS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}


def make_random_page(seed: int, style: str) -> tuple[str, list[str]]:
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return make_prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    def make_links(n: int) -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href='/'>{make_text(1, 6)}</a>" for _ in range(n))
            + "</ul>"
        )

    def make_element(role: str, content: str, tag: str = "div") -> str:
        if style == "landmarks" and role in LANDMARK_TAGS:
            return f"<{LANDMARK_TAGS[role]}>{content}</{LANDMARK_TAGS[role]}>"
        css_class = {
            "named": role,
            "landmarks": role,
            "meaningless": f"c{sum(role.encode())}",
        }.get(style)
        return (
            f"<{tag} class='{css_class}'>{content}</{tag}>"
            if css_class
            else f"<{tag}>{content}</{tag}>"
        )

    block_specs = [("h1", 3, 8), ("p", 30, 90), ("p", 30, 90)]
    block_specs += rng.choices(
        [("p", 2, 120)] * 5 + [("h2", 2, 5), ("blockquote", 9, 30)],
        k=rng.randint(0, 12),
    )
    blocks = [
        (tag, make_text(min_words, max_words))
        for tag, min_words, max_words in block_specs
    ]
    article = [f"<{tag}>{content}</{tag}>" for tag, content in blocks]
    article.insert(2, make_element("advert", make_text(5, 15)))
    comments = "".join(
        make_element("comment", f"<b>ann</b><p>{make_text(5, 60)}</p>")
        for _ in range(rng.randint(0, 25))
    )
    column_tag = "td" if style == "table" else "div"
    columns = make_element("menu", make_links(12), column_tag) + make_element(
        "story", "".join(article), column_tag
    )
    columns += make_element(
        "sidebar",
        f"<h3>{make_text(2, 3)}</h3><p>{make_text(10, 40)}</p>{make_links(5)}",
        column_tag,
    )
    sections = [
        make_element("header", make_text(2, 8) + make_links(6)),
        make_element("notice", f"<p>{make_text(15, 40)}</p><button>Agree</button>"),
        (
            f"<table><tr>{columns}</tr></table>"
            if style == "table"
            else make_element("columns", columns)
        ),
        make_element(
            "comments",
            f"<h3>{make_text(1, 2)}</h3>{comments}<form><p>{make_text(3, 9)}</p></form>",
        ),
        make_element("footer", f"<p>{make_text(5, 30)}</p>"),
    ]
    return f"<html><body>{make_element('page', ''.join(sections))}</body></html>", [
        content for _, content in blocks
    ]
