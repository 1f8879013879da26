"""Random HTML test pages built from common site components. All text is synthetic."""

from __future__ import annotations

import random

from tests.llm.corpus import prose

# Markup styles for page sections: HTML5 semantic tags, descriptive class names or generated class names.
STYLES = ("tags", "names", "hashes")
TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
    "page": "main",
}


def random_page(seed: int, style: str) -> tuple[str, str]:
    """Generate a random page and return its HTML and article text."""
    rng = random.Random(seed)

    def sentence(min_words: int, max_words: int) -> str:
        return (
            prose(rng.getrandbits(32), rng.randint(min_words, max_words)).capitalize()
            + "."
        )

    def wrap(role: str, *children: str) -> str:
        tag = TAGS.get(role, "div") if style == "tags" else "div"
        class_name = (
            f"x{random.Random(f'{seed}{role}').getrandbits(20)}"
            if style == "hashes"
            else role
        )
        return f'<{tag} class="{class_name}">{"".join(children)}</{tag}>'

    def maybe(fragment: str) -> str:
        return fragment if rng.random() < 0.6 else ""

    def link_list() -> str:
        items = (
            f'<li><a href="/{index}">{sentence(1, 6)}</a>'
            for index in range(rng.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def comment(reader_id: int) -> str:
        return wrap(
            "comment", f"<div>reader{reader_id} wrote:</div><p>{sentence(5, 120)}</p>"
        )

    blocks = [("h1", sentence(2, 9)), ("p", sentence(30, 90))]
    block_specs = rng.choices(
        [("p", 30, 150), ("p", 1, 9), ("h2", 1, 5), ("pre", 5, 40)],
        k=rng.randint(0, 12),
    )
    blocks += [
        (tag, sentence(min_words, max_words))
        for tag, min_words, max_words in block_specs
    ]
    markup = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    advert = wrap("ad", f"<small>Advertisement</small><p>{sentence(5, 30)}")
    markup.insert(rng.randint(2, len(markup)), maybe(advert))
    page = [
        maybe(
            wrap(
                "notice", f"We use cookies. {sentence(10, 40)} <button>Accept</button>"
            )
        ),
        wrap(
            "header",
            f'<a href="/">{sentence(1, 3)}</a>',
            maybe(f"<p>{sentence(3, 9)}</p>"),
        ),
        wrap("menu", link_list()),
        wrap(
            "page",
            wrap(
                "column",
                wrap("post", *markup),
                maybe(wrap("comments", *map(comment, range(rng.randint(1, 20))))),
            ),
            maybe(
                wrap(
                    "sidebar",
                    f"<h3>{sentence(1, 3)}</h3>",
                    link_list(),
                    maybe(f"<p>{sentence(10, 50)}</p>"),
                )
            ),
        ),
        maybe(f"<form><p>{sentence(10, 40)}</p><input></form>"),
        wrap("footer", maybe(link_list()), f"<p>&copy; 2020 {sentence(2, 40)}</p>"),
    ]
    return f"<html><body>{''.join(page)}</body></html>", "\n".join(
        text for _, text in blocks
    )
