"""Extract the main text from web pages using tag-path ratios.

Articles have long, punctuated blocks under the same tag path; boilerplate has short, unpunctuated ones. Length and
punctuation are aggregated per path, smoothed over neighbouring paths, combined and compared with a threshold
(after Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", 2013). Pages are processed independently, without
a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from speechtables.llm.batches import append_columns, text_or_empty
from speechtables.llm.html_blocks import (
    BOILERPLATE_WORDS,
    TEXT_TAGS,
    BlockParser,
    TagPath,
)

PUNCTUATION = re.compile("[.,;:!?。，、；：！？।،؟]")
# Decay factor applied to a ratio for each tree level between two paths.
SMOOTHING = 0.3
TEXT_FLOW_TAGS = TEXT_TAGS | frozenset(
    "header section table tbody td tfoot th thead tr".split()
)
# Weight of punctuation in the geometric mean of the punctuation and length ratios.
PUNCTUATION_FRACTION = 0.25
# Score multipliers for markup hints on a path.
NAMED_CONTENT_WEIGHT = 4.0
UNDER_HEADLINE_WEIGHT = 3.0
OUTSIDE_LANDMARK_WEIGHT = 0.02
HEADLINE_WEIGHT = 2.0


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or replace ``text`` with the ``html`` blocks whose path scores at least ``threshold`` times the maximum.

    Entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines; a line break
    ends a block. Elements marked up as hidden, menus, forms, comments or similar boilerplate are skipped. Null,
    empty and malformed pages yield any recoverable text, or an empty string. Tied paths are all kept. Each row is
    processed independently, regardless of its other columns.
    """

    def extract_batch(html: pa.Array) -> list[list[str]]:
        return [[main_text(page, threshold) for page in html.to_pylist()]]

    return append_columns(pages, [text_or_empty("html")], "text string", extract_batch)


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    page = BlockParser(html)
    text = _select_text(page, threshold)
    # A class such as "sidebar-left" may describe the layout of a wrapper that also contains the article.
    if not text and (
        false_positives := BOILERPLATE_WORDS.intersection(page.around_headline or ())
    ):
        return _select_text(BlockParser(html, harmless=false_positives), threshold)
    return text


def _select_text(page: BlockParser, threshold: float) -> str:
    for path, text in page.blocks:
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_marks += len(PUNCTUATION.findall(text))
    scores = _score_paths(list(page.paths.values()))
    min_score = threshold * max(scores.values(), default=0)
    scores |= {
        path: score * HEADLINE_WEIGHT
        for path, score in scores.items()
        if path.tag == "h1"
    }
    return "\n".join(
        text
        for path, text in page.blocks
        if scores[path] >= min_score and scores[path] > 0
    )


def _score_paths(paths: list[TagPath]) -> dict[TagPath, float]:
    """Compute the combined length and punctuation score of each path that has text."""
    weights = _compute_path_weights(paths)
    length = _smooth_ratios(
        paths, {path: weight * path.n_chars for path, weight in weights.items()}
    )
    punctuation = _smooth_ratios(
        paths, {path: weight * (path.n_marks + 1) for path, weight in weights.items()}
    )
    return {
        path: _non_link_ratio(path)
        * length[path] ** (1 - PUNCTUATION_FRACTION)
        * punctuation[path] ** PUNCTUATION_FRACTION
        for path in weights
    }


def _non_link_ratio(path: TagPath) -> float:
    return 1 if path.tag == "h1" else max(0, 1 - path.n_link_chars / path.n_chars)


def _compute_path_weights(paths: list[TagPath]) -> dict[TagPath, float]:
    """Compute the weight that converts totals to ratios for each path that has text.

    Dividing by the square root of the block count rewards both total text and long blocks. Dividing by the square
    root of the repeated container count keeps many comments or teasers from outweighing a single one.
    """
    text_paths = [path for path in paths if path.n_blocks]
    has_single_article = (
        sum(
            article.n_elements
            for article in {path.article for path in text_paths} - {None}
        )
        == 1
    )
    has_main = any(path.in_main for path in text_paths)
    under_headline = {path.parent for path in text_paths if path.tag == "h1"} - {
        paths[0]
    }
    n_containers = {None: 1, paths[0]: 1}
    for path in paths[1:]:
        n_containers[path] = (
            n_containers[path.parent] if path.tag in TEXT_FLOW_TAGS else path.n_elements
        )
        if path.parent in under_headline and path.tag != "h1":
            under_headline.add(path)

    def compute_weight(path: TagPath) -> float:
        hints = [
            (
                (has_single_article and not path.article)
                or (has_main and not path.in_main),
                OUTSIDE_LANDMARK_WEIGHT,
            ),
            (path.named_content or path.article, NAMED_CONTENT_WEIGHT),
            (path in under_headline, UNDER_HEADLINE_WEIGHT),
        ]
        hint_weight = math.prod(factor for applies, factor in hints if applies)
        return (
            hint_weight
            * _non_link_ratio(path)
            / math.sqrt(path.n_blocks * n_containers[path.parent])
        )

    return {path: compute_weight(path) for path in text_paths}


def _smooth_ratios(
    paths: list[TagPath], raw_ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate ratios through the path tree, first bottom-up and then top-down.

    Edges within running text, such as from a list to its items, have no decay, so a short heading inherits the ratio
    of the surrounding paragraphs. Each edge between layout containers decays the ratio.
    """
    root, ratios = paths[0], {}
    text_sums = defaultdict(float)
    container_maxima = defaultdict(float)
    for path in reversed(paths):
        ratios[path] = raw_ratios.get(path, 0) + max(
            text_sums[path], container_maxima[path]
        )
        if path.tag in TEXT_TAGS or (path.parent is not root and path.n_elements > 1):
            text_sums[path.parent] += ratios[path]
        else:
            container_maxima[path.parent] = max(
                container_maxima[path.parent], SMOOTHING * ratios[path]
            )
    for path in paths[1:]:
        is_wrapper = (path.article or path.parent.named_content) and not path.n_blocks
        inherited = ratios[path.parent] * (
            1 if path.tag in TEXT_FLOW_TAGS or is_wrapper else SMOOTHING
        )
        ratios[path] = max(ratios[path], inherited)
    return ratios
