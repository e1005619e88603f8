"""Extracts the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Block features are the ancestor tags and class names, plus text length, link density and punctuation. The linear chain
has four states, so the model also learns that interruptions are short and that an article does not resume once it ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.functions.columns import ColumnOrName, all_not_null
from viewmill.llm.crf import SequenceBatch, LinearChainCRF, fit_crf
from viewmill.llm.page_blocks import Block, extract_leaf_blocks
from viewmill.llm.words import iter_slices

BLOCK_SEPARATOR = "\n\n"

_STATES = _BEFORE, _MAIN, _INSET, _AFTER = range(4)


@dataclass(frozen=True)
class MainTextExtractor:
    """A fitted CRF and a mapping from each feature name to its row in the emission weights."""

    features: Mapping[str, int]
    field: LinearChainCRF


def fit_extractor(
    labeled_df: DataFrame, *, max_pages: int = 2000, penalty: float = 0.3
) -> MainTextExtractor:
    """Fit an extractor on up to `max_pages` rows of `html` and `main_text` (blocks separated by blank lines).

    Pages are sampled by content hash and the model is fitted on the driver. Rows with a null in either column are
    skipped.
    """
    non_null_df = labeled_df.filter(all_not_null("html", "main_text")).select(
        "html", "main_text"
    )
    sample = non_null_df.orderBy(F.xxhash64("html", "main_text")).take(max_pages)
    pages = [extract_leaf_blocks(row.html) for row in sample]
    if not any(pages):
        raise DataValidationError("There is no labelled page with text to learn from")
    feature_names = sorted(
        {name for page in pages for block in page for name in chain(*block.features)}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    states = np.concatenate(
        [_label_block_states(page, row.main_text) for page, row in zip(pages, sample)]
    )
    return MainTextExtractor(
        feature_index,
        fit_crf(
            _build_crf_sequences(pages, feature_index), states, len(_STATES), 2, penalty
        ),
    )


def main_text(html: ColumnOrName, extractor: MainTextExtractor) -> Column:
    """Extract the article blocks from the full page, in document order and separated by blank lines.

    Character references are decoded and whitespace within each block is collapsed. Null or empty pages, and pages
    without an article, return an empty string. Malformed HTML never raises. Only this column is read and rows are
    processed independently, so duplicate rows get identical results and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, 2**22):
                pages = [
                    extract_leaf_blocks(page_html)
                    for page_html in batch[row_slice].to_pylist()
                ]
                is_main = iter(
                    (
                        extractor.field.decode(
                            _build_crf_sequences(pages, extractor.features)
                        )
                        == _MAIN
                    ).tolist()
                )
                articles = [
                    [block.text for block in page if next(is_main)] for page in pages
                ]
                yield pa.array([BLOCK_SEPARATOR.join(article) for article in articles])

    return extract(F.make_valid_utf8(html))


def _build_crf_sequences(
    pages: Sequence[list[Block]], feature_index: Mapping[str, int]
) -> SequenceBatch:
    """Encode pages as CRF sequences, ignoring features not seen in training.

    Blocks with identical features share a row of the feature matrix.
    """
    blocks = list(chain(*pages))
    row_by_features: dict[tuple, int] = {}
    block_rows = np.array(
        [
            row_by_features.setdefault(block.features, len(row_by_features))
            for block in blocks
        ],
        np.intp,
    )
    feature_matrix = np.zeros((len(row_by_features), len(feature_index)))
    for block_features, row in row_by_features.items():
        feature_matrix[
            row,
            [
                feature_index[name]
                for name in chain(*block_features)
                if name in feature_index
            ],
        ] = 1
    transition_types = np.array([block.continues for block in blocks], np.intp)
    return SequenceBatch(
        feature_matrix,
        block_rows,
        transition_types,
        np.array([len(page) for page in pages]),
    )


def _label_block_states(page: list[Block], expected_text: str) -> np.ndarray:
    expected_blocks = [
        " ".join(block.split()) for block in expected_text.split(BLOCK_SEPARATOR)
    ]
    matches = SequenceMatcher(
        None, [block.text for block in page], expected_blocks, autojunk=False
    ).get_matching_blocks()
    main_indices = [
        index for start, _, length in matches for index in range(start, start + length)
    ]
    states = np.full(len(page), _BEFORE)
    if main_indices:
        states[main_indices[0] :], states[main_indices[-1] :], states[main_indices] = (
            _INSET,
            _AFTER,
            _MAIN,
        )
    return states
