"""Link-density and text-pattern heuristics for menus, adverts and comments that the markup does not identify."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain

from boursekit.llm.page_lines import HEADING_TAGS, LayoutContainer, Line, Page

# Common titles of comment sections, related-article lists and adverts.
BOILERPLATE_LABEL = re.compile(
    r"(?:(?:\d+ |reader |user )?(?:comments?|replies|kommentare|commentaires|comentarios)(?: ?\(\d+\))?|\d+ responses"
    r"|leave a (?:comment|reply)|(?:more|related) (?:articles|posts|stories)|most (?:read|popular)"
    r"|you (?:may|might) also like|advertisement|sponsored(?: content)?|anzeige|publicité|publicidad):?",
    re.IGNORECASE,
)
# The header or footer of a user comment: its author, timestamp or reply link.
COMMENT_SIGNATURE = re.compile(
    r"\b(?:says|said|wrote|writes):?$|\bago\b|^reply\b|^posted (?:by|on)\b",
    re.IGNORECASE,
)
LEGAL_NOTICE = re.compile(
    r"^(?:©|\(c\) \d{4}|copyright (?:©|\(c\)|\d{4}))|\buses? cookies\b", re.IGNORECASE
)


def strip_boilerplate(
    page: Page, max_link_density: float, min_prose_length: int
) -> list[Line]:
    """Return the lines of `page` with the text of boilerplate lines cleared.

    Lines above `max_link_density` count as menu items, and lines of at least `min_prose_length` characters as prose.
    A range is never stripped if it contains a headline or, on a page without one, the first link-free prose line.
    """
    lines = page.lines
    protected_indices = [i for i, line in enumerate(lines) if line.is_headline]
    protected_indices = (
        protected_indices
        or [
            i
            for i, line in enumerate(lines)
            if len(line.text) >= min_prose_length and not line.linked
        ][:1]
    )
    coverage_deltas = [0] * (len(lines) + 1)
    for start, stop in chain(
        _find_menus(lines, max_link_density, min_prose_length),
        _find_labelled_sections(lines),
        _find_comment_threads(page, min_prose_length),
    ):
        if bisect_left(protected_indices, start) == bisect_left(
            protected_indices, stop
        ):
            coverage_deltas[start] += 1
            coverage_deltas[stop] -= 1
    return [
        line._replace(text="") if coverage else line
        for line, coverage in zip(lines, accumulate(coverage_deltas))
    ]


def _find_menus(
    lines: list[Line], max_link_density: float, min_prose_length: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges for link-heavy lines and for the headings of containers that hold only links.

    In containers with prose, linked headings and linked paragraphs ending in a period count as content.
    """
    prose_containers = {
        line.box
        for line in lines
        if len(line.text) >= min_prose_length and line.linked <= max_link_density
    }
    next_content_index = len(lines)
    for i, line in reversed(list(enumerate(lines))):
        is_heading = line.block in HEADING_TAGS
        allow_links = line.box in prose_containers and (
            is_heading or (line.block == "p" and line.text.endswith("."))
        )
        is_menu_heading = (
            is_heading
            and i == line.box.first
            and i + 1 < line.box.stop <= next_content_index
        )
        if is_menu_heading or (line.linked > max_link_density and not allow_links):
            yield i, i + 1
        else:
            next_content_index = i


def _find_labelled_sections(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Yield ranges that start at a heading or a container's first line matching `BOILERPLATE_LABEL`.

    Each range extends to the container's next heading of the same or higher level, or to the container's end.
    """
    next_heading: dict[tuple[LayoutContainer, str], int] = {}
    for i, line in reversed(list(enumerate(lines))):
        starts_container = i == line.box.first and line.box.tag not in (
            "article",
            "body",
            "main",
        )
        if (
            starts_container or line.block in HEADING_TAGS
        ) and BOILERPLATE_LABEL.fullmatch(line.text):
            yield i, next_heading.get((line.box, line.block), line.box.stop)
        if line.block in HEADING_TAGS:
            next_heading.update(
                {(line.box, tag): i for tag in HEADING_TAGS if tag >= line.block}
            )


def _find_comment_threads(
    page: Page, min_prose_length: int
) -> Iterator[tuple[int, int]]:
    """Return ranges of repeated sibling containers whose first or last line matches `COMMENT_SIGNATURE`.

    Siblings are grouped by kind, ignoring digits so that numbered comments fall into the same group.
    """
    comment_groups: defaultdict[tuple[int, str], list[LayoutContainer]] = defaultdict(
        list
    )
    for container in page.boxes[1:]:
        boundary_lines = (
            (page.lines[container.first], page.lines[container.stop - 1])
            if container.stop - container.first > 1
            else ()
        )
        if any(
            len(line.text) < min_prose_length and COMMENT_SIGNATURE.search(line.text)
            for line in boundary_lines
        ):
            comment_groups[
                container.parent, re.sub("[0-9]+", "", container.kind)
            ].append(container)
    return (
        (container.first, container.stop)
        for siblings in comment_groups.values()
        if len(siblings) > 1
        for container in siblings
    )
