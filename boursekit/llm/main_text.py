"""Main text extraction from HTML pages using the line-block distribution.

Based on Chen, "General Web Page Text Extraction Based on the Line-Block Distribution Function" (2010).
After stripping markup, line lengths are summed over a sliding window to measure text density.
An article starts where the density rises sharply and ends where it drops to zero. The blank lines
that cause the drop come from the layout: one per container that opens or closes, and one per menu.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from boursekit.llm.page_furniture import LEGAL_NOTICE, strip_boilerplate
from boursekit.llm.page_lines import HEADING_TAGS, Line, parse_page
from boursekit.llm.texts import map_texts


@dataclass(frozen=True)
class ExtractionConfig:
    """Configuration for main text extraction.

    Attributes:
        window: Number of lines per block.
        surge: Block length, in characters, at which a region counts as dense. Lowered to the
            article's peak if the article never reaches it.
        emphasis: Weight multiplier, applied once for text under a headline and once for text
            marked up as an article.
        share: Minimum score for keeping a region, as a fraction of the highest score.
        edge_share: Minimum length of a blank-separated passage at either end of a region, as a
            fraction of the region's longest passage.
        most_linked: Link density above which a line is treated as part of a menu.
    """

    window: int = 3
    surge: int = 80
    emphasis: int = 4
    share: float = 0.5
    edge_share: float = 0.2
    most_linked: float = 0.8


class DensityRow(NamedTuple):
    """A line in the distribution, blank by default. Rows with `is_firm` set are never trimmed from a region."""

    text: str = ""
    is_headline: bool = False
    is_declared: bool = False
    is_framed: bool = False
    is_firm: bool = False


def main_text(
    html: Column | str, config: ExtractionConfig = ExtractionConfig()
) -> Column:
    """Extract the main text from a column of full HTML pages, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null, empty and boilerplate-only pages return an empty string. Malformed markup is parsed on a
    best-effort basis in linear time. All regions tied for the highest score are kept.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, config) for page in pages.to_pylist()], pages.type
        )

    return map_texts(html, lambda: extract_batch, "string")


def extract_main_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Extract the main text from a single HTML page."""
    rows = _insert_blank_lines(
        strip_boilerplate(
            parse_page(html, config.surge), config.most_linked, config.surge
        ),
        config,
    )
    lengths = [
        len(row.text) * (config.emphasis if row.is_declared else 1) for row in rows
    ]
    block_lengths = _compute_block_lengths(lengths, config.window)
    peak = max(
        [length for length, row in zip(block_lengths, rows) if row.is_framed]
        or block_lengths,
        default=0,
    )
    regions = list(_find_dense_regions(block_lengths, min(config.surge, peak)))
    regions = [
        region for region in regions if rows[region.stop - 1].is_framed
    ] or regions
    article_regions = [
        region for region in regions if rows[region.stop - 1].is_declared
    ]

    def score_region(region: slice) -> int:
        return sum(lengths[region]) * (
            config.emphasis if any(row.is_headline for row in rows[region]) else 1
        )

    max_score = max(map(score_region, regions), default=0)
    if any(score_region(region) == max_score for region in article_regions):
        regions = article_regions
    selected = (
        region for region in regions if score_region(region) >= config.share * max_score
    )
    return "\n".join(
        row.text for region in selected for row in _trim_region(rows[region], config)
    )


def _find_content_bounds(
    lines: list[Line], config: ExtractionConfig
) -> tuple[range, range]:
    """Return the line ranges of the page's core content and its frame. Either may be empty.

    The core is the container family with the most text, starting at its headline. The frame is that
    headline's article element, or its container if that encloses the core. Regions are never split
    inside the core and are always split at the frame's boundaries.
    """
    family_scores: Counter[int] = Counter()
    for line in lines:
        family_scores[line.box.family] += (
            len(line.text)
            * (config.emphasis if line.article else 1)
            * (not line.is_headline)
        )
    paragraph_counts = Counter(
        line.box
        for line in lines
        if len(line.text) >= config.surge and not line.is_headline
    )
    for family in {
        line.box.family
        for line in lines
        if line.is_headline and paragraph_counts[line.box] > 1
    }:
        family_scores[family] *= config.emphasis
    best_family = max(family_scores, key=family_scores.get, default=0)
    body_indices = [
        i
        for i, line in enumerate(lines)
        if line.text and line.box.family == best_family and not line.is_headline
    ]
    if not body_indices:
        return range(0), range(0)

    core = range(body_indices[0], body_indices[-1] + 1)
    first_line = lines[body_indices[0]]
    headline_indices = [i for i, line in enumerate(lines) if line.is_headline]
    for i in sorted(
        headline_indices, key=lambda i: (i > core.start, abs(core.start - i))
    ):
        container = lines[i].article if _is_in_article(lines[i]) else lines[i].box
        if (
            container.tag != "body"
            and container.first <= core.start
            and core.stop <= container.stop
        ):
            return range(min(i, core.start), core.stop), range(
                container.first, container.stop
            )
        if container.tag == "article" and not _is_in_article(first_line):
            return range(0), range(container.first, container.stop)

    headline_index = max(
        (i for i in headline_indices if i < core.start), default=core.start
    )
    include_headline = first_line.block not in HEADING_TAGS and all(
        line.text for line in lines[headline_index : core.start]
    )
    return range(headline_index if include_headline else core.start, core.stop), range(
        0
    )


def _is_in_article(line: Line) -> bool:
    return line.article is not None and line.article.tag == "article"


def _insert_blank_lines(
    lines: list[Line], config: ExtractionConfig
) -> list[DensityRow]:
    """Return non-empty lines with blank rows at layout boundaries, dropping legal notices outside the article."""
    core, frame = _find_content_bounds(lines, config)
    rows: list[DensityRow] = []
    prev_index, min_depth = 0, 0
    for i, line in enumerate(lines):
        min_depth = min(min_depth, line.floor)
        is_outside = (
            not line.article
            and i not in frame
            and (i not in core or _is_standalone(line))
        )
        if not line.text or (
            is_outside and i not in core[1:-1] and LEGAL_NOTICE.search(line.text)
        ):
            continue
        if line.article is not lines[prev_index].article or (i in frame) != (
            prev_index in frame
        ):
            n_blanks = config.window
        else:
            max_blanks = (
                config.window - 1 if line.article or i in core[1:] else config.window
            )
            n_blanks = min(
                _count_container_boundaries(lines[prev_index], line, min_depth)
                + (i > prev_index + 1),
                max_blanks,
            )
        is_protected = bool(line.article) or line.is_headline or i in core
        rows += [DensityRow()] * n_blanks + [
            DensityRow(
                line.text,
                line.is_headline,
                bool(line.article),
                i in frame,
                is_protected,
            )
        ]
        prev_index, min_depth = i, line.box.depth
    return rows


def _is_standalone(line: Line) -> bool:
    return line.box.tag == "body" or line.box.stop - line.box.first == 1


def _count_container_boundaries(prev_line: Line, line: Line, min_depth: int) -> int:
    """Count containers closed and opened between two lines, treating siblings of the same kind as continuous text."""
    n_closed = prev_line.box.depth - min_depth
    n_opened = line.box.depth - min_depth
    # A plain div or td gives no signal about its content unless it is itself the paragraph element.
    is_informative = (
        line.box.kind not in ("div", "td")
        or line.block == prev_line.block == line.box.kind
    )
    return (
        0
        if n_closed == n_opened == 1
        and line.box.kind == prev_line.box.kind
        and is_informative
        else n_closed + n_opened
    )


def _compute_block_lengths(lengths: list[int], window: int) -> list[int]:
    """Return the line-block distribution: the total length of the `window` lines starting at each line."""
    prefix_sums = list(accumulate(lengths + [0] * window, initial=0))
    return [prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))]


def _find_dense_regions(block_lengths: list[int], threshold: int) -> Iterator[slice]:
    """Yield a slice for each run of non-zero block lengths whose peak reaches `threshold`."""
    start = 0
    for has_text, group in groupby(block_lengths, bool):
        run = list(group)
        if has_text and max(run) >= threshold:
            yield slice(start, start + len(run))
        start += len(run)


def _trim_region(
    region: list[DensityRow], config: ExtractionConfig
) -> list[DensityRow]:
    """Return a region's non-blank rows, trimming short passages that the sliding window included at either end."""
    passages = [
        list(group)
        for has_text, group in groupby(region, lambda row: bool(row.text))
        if has_text
    ]
    lengths = [sum(len(row.text) for row in passage) for passage in passages]
    min_length = min(max(config.surge, config.edge_share * max(lengths)), max(lengths))
    content_indices = [
        i
        for i, passage in enumerate(passages)
        if lengths[i] >= min_length or any(row.is_firm for row in passage)
    ]
    return [
        row
        for passage in passages[content_indices[0] : content_indices[-1] + 1]
        for row in passage
    ]
