"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier predicts the log-odds that each text block is content, based on its words,
links and surrounding elements. These become the source and sink edge capacities. Edges between
consecutive blocks, and between blocks that are close in the element tree, penalize differing
labels. Maximum flow then finds the minimum-cost labelling of the whole page, so a short line inside
the article is kept and a long one among menus is dropped. Extraction is one pass with no shuffle.
"""

import math
import re
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from rosterlink.llm.corpus import make_text_udf, sanitize_text
from rosterlink.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from rosterlink.llm.min_cut import find_min_cut_source_set
from rosterlink.llm.page_parts import (
    ARTICLE_TAGS,
    BOILERPLATE_TAGS,
    PROSE_TAGS,
    PageParts,
)
from rosterlink.llm.training import Adam, balanced_sample
from rosterlink.sources.scratch import materialize

_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|uses? cookies|privacy policy|advertisement"
)
_MAX_NOTICE_CHARS = 300
_SATURATION_CHARS = 600
_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100
_TRAINING_STEPS = 300
_EXAMPLES_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.float64()), "label": pa.bool_()})
)


class Features(NamedTuple):
    """A block's feature values, each in [0, 1], or the classifier's weight for each feature."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    is_prose: float
    is_heading: float
    reads_like_notice: float
    boilerplate_share: float
    doubtful_share: float
    follows_closing_heading: float
    in_article: float
    beside_article: float
    in_densest: float


# Initial weights for training, in log-odds. Unambiguous markup signals outweigh text features.
DEFAULT_WEIGHTS = Features(
    constant=-3.4,
    length=2.3,
    link_share=-4.5,
    ends_sentence=0.4,
    is_prose=0.8,
    is_heading=1.4,
    reads_like_notice=-1.5,
    boilerplate_share=-12.0,
    doubtful_share=-1.5,
    follows_closing_heading=-8.0,
    in_article=3.0,
    beside_article=-3.5,
    in_densest=3.0,
)


def _extract_features(parts: PageParts) -> list[Features]:
    def featurize_block(block: Block) -> Features:
        size = sum(run.size for run in block.runs)
        in_main_region = block.box in parts.article or block.box in parts.densest

        def get_text_share(elements: Container[Element]) -> float:
            return sum(run.size for run in block.runs if run.element in elements) / size

        return Features(
            constant=1,
            length=math.log1p(min(size, _SATURATION_CHARS) / 6)
            / math.log1p(_SATURATION_CHARS / 6),
            link_share=sum(run.size for run in block.runs if run.element.is_link)
            / size,
            ends_sentence=block.text[-1] in '.!?…。”"',
            is_prose=block.box.tag in PROSE_TAGS,
            is_heading=block.box.tag in HEADING_TAGS,
            reads_like_notice=size <= _MAX_NOTICE_CHARS
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
            boilerplate_share=get_text_share(parts.boilerplate),
            doubtful_share=get_text_share(parts.doubtful),
            follows_closing_heading=block.box in parts.closed,
            in_article=block.box in parts.article,
            beside_article=bool(parts.article) and not in_main_region,
            in_densest=block.box in parts.densest,
        )

    return list(map(featurize_block, parts.blocks))


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _build_block_edges(
    blocks: list[Block], features: list[Features]
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to its predecessor and its last matching sibling."""
    last_sibling: dict[tuple, int] = {}
    for idx, block in enumerate(blocks):
        sibling_key = (block.box.parent, block.box.tag, block.box.names)
        for other_idx in {idx - 1, last_sibling.get(sibling_key, -1)} - {-1}:
            proximity = 2 / max(2, _tree_distance(blocks[other_idx].box, block.box))
            contrast = abs(
                features[idx].boilerplate_share - features[other_idx].boilerplate_share
            )
            yield other_idx, idx, proximity**2 * (1 - 0.8 * contrast) * (
                1 if other_idx == idx - 1 else 0.5
            )
        last_sibling[sibling_key] = idx


class Labeller(NamedTuple):
    """A block classifier with a log-odds penalty for labelling adjacent paragraphs differently."""

    weights: Features = DEFAULT_WEIGHTS
    smoothness: float = 1.2

    def label(self, html: str) -> list[tuple[str, bool]]:
        """Return (text, is_content) for each block in document order."""
        parts = PageParts(Page(html))
        features = _extract_features(parts)
        logits = (
            sum(w * x for w, x in zip(self.weights, vector)) for vector in features
        )
        gains = [round(_CAPACITY_SCALE * logit) for logit in logits]
        scale = _CAPACITY_SCALE * self.smoothness
        edges = [
            (a, b, round(scale * weight))
            for a, b, weight in _build_block_edges(parts.blocks, features)
        ]
        return list(
            zip(
                (block.text for block in parts.blocks),
                find_min_cut_source_set(gains, edges),
            )
        )

    def main_text(self, html: str) -> str:
        return " ".join(text for text, is_content in self.label(html) if is_content)


def _build_examples(parts: PageParts, labels: list[bool]) -> list[tuple]:
    return [
        (list(map(float, features)), label)
        for features, label in zip(_extract_features(parts), labels)
    ]


def _label_from_text(htmls: pa.Array, articles: pa.Array) -> pa.Array:
    def label_page(html: str, article: str) -> list[tuple]:
        parts = PageParts(Page(html))
        reference_text = f" {' '.join(article.split())} "
        return _build_examples(
            parts, [f" {block.text} " in reference_text for block in parts.blocks]
        )

    return pa.array(
        map(label_page, htmls.to_pylist(), articles.to_pylist()), _EXAMPLES_TYPE
    )


def _label_from_markup(htmls: pa.Array) -> pa.Array:
    def label_page(html: str) -> list[tuple]:
        parts = PageParts(page := Page(html))
        if not parts.principal:
            return []
        content_elements = parts.principal - parts.closed
        labels = [block.box in content_elements for block in parts.blocks]
        original_examples = _build_examples(parts, labels)
        for element in page.elements:
            element.names = ""
            element.tag = (
                "div" if element.tag in BOILERPLATE_TAGS | ARTICLE_TAGS else element.tag
            )
        return original_examples + _build_examples(PageParts(page), labels)

    return pa.array(map(label_page, htmls.to_pylist()), _EXAMPLES_TYPE)


def _fit_logistic_regression(
    examples: DataFrame, max_blocks: int, reg_param_fn: Callable[[int], float]
) -> Labeller:
    """Fit a logistic regression on (page, examples), L2-regularized towards `DEFAULT_WEIGHTS`."""
    rows = examples.selectExpr("page", "posexplode(examples) AS (place, block)")
    rows = rows.selectExpr("struct(page, place) AS at", "block.*")
    sample = balanced_sample(rows, "at", max_blocks, kept="features").toArrow()

    default_weights = np.array(DEFAULT_WEIGHTS)
    weights = np.array(DEFAULT_WEIGHTS)
    features = np.reshape(sample["features"].to_pylist(), (-1, len(weights)))
    labels = sample["label"].to_numpy()
    optimiser = Adam([weights])
    for step in range(_TRAINING_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = errors @ features + reg_param_fn(len(labels)) * (
            weights - default_weights
        )
        optimiser.step([gradient], 0.2 * (1 - step / _TRAINING_STEPS))
    return Labeller(Features(*weights.tolist()))


def fit_labeller(
    pages: DataFrame, max_blocks: int = 50_000, reg_param: float = 0.1
) -> Labeller:
    """Fit the classifier on pages with `html` and ground-truth main `text`.

    Trains on at most `max_blocks` blocks, labelling those that appear in the text as content.
    `reg_param` is the L2 regularization strength towards the default weights, which are returned
    if there are no examples. Pages with null text are skipped.
    """
    label_udf = make_text_udf(_label_from_text, from_arrow_type(_EXAMPLES_TYPE))
    examples_col = label_udf(sanitize_text("html"), sanitize_text()).alias("examples")
    examples = pages.where("text IS NOT NULL").select(
        xxhash64("html").alias("page"), examples_col
    )
    return _fit_logistic_regression(examples, max_blocks, lambda _: reg_param)


def fit_labeller_from_markup(
    pages: DataFrame,
    max_pages: int = 1_000,
    max_blocks: int = 20_000,
    reg_per_example: float = 0.05,
) -> Labeller:
    """Fit the classifier without ground-truth text, using weak labels from <article> markup.

    Up to `max_pages` pages are used, both unchanged and with semantic markup stripped, so that the
    model generalizes to pages without it. The labels are weak regardless of sample size, so each
    example adds `reg_per_example` to the L2 regularization towards the default weights. If no page
    has usable markup, the default weights are returned.
    """
    examples_col = make_text_udf(_label_from_markup, from_arrow_type(_EXAMPLES_TYPE))(
        sanitize_text("html")
    )
    output_col = struct(
        xxhash64("html").alias("page"), examples_col.alias("examples")
    ).alias("drawn")
    sample = balanced_sample(
        pages.selectExpr("html", "0 AS label"), "html", max_pages, output_col
    )
    return _fit_logistic_regression(
        materialize(sample.select("drawn.*")),
        max_blocks,
        lambda count: reg_per_example * count,
    )


def extract_main_text(pages: DataFrame, labeller: Labeller = Labeller()) -> DataFrame:
    """Return (page_id, url, text) for each row, extracting the main text from its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and content blocks are
    joined with a single space in document order. Scripts, styles and hidden elements are always
    excluded, as are blocks where both labels have equal cost. Null or empty HTML and pages with no
    content produce an empty string. Null ids, null URLs and duplicate rows are passed through, and
    empty input returns no rows.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(map(labeller.main_text, htmls.to_pylist()), pa.string())

    text = make_text_udf(extract, "string")(sanitize_text("html"))
    return pages.select("page_id", "url", text.alias("text"))
