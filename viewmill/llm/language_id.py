"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, of all lengths up to `longest_gram`, that two texts share (the presence variant
of the blended spectrum kernel), normalised so that self-similarity is 1. The Nyström method restricts the solution to
the span of a few hundred landmark texts, and languages are fitted one-vs-rest.

The kernel is a product of presence matrices, so `K(texts, landmarks) @ coefficients` is evaluated right to left: the
landmarks and coefficients are multiplied once, after which scoring a batch of texts takes a single matrix product.

Longer texts contain more n-grams that appear in no landmark, which lowers all their kernel values. Each text is
therefore scored in windows, and the window scores are pooled.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.arrow import from_matrix, to_matrix
from viewmill.functions.columns import (
    ColumnOrName,
    map_values,
    seeded_hash,
    seeded_uniform,
)
from viewmill.llm.presence import SparseBinaryMatrix
from viewmill.llm.words import SLICE_ROWS, offsets, split_batches, iter_slices
from viewmill.operators.frames import project, summarise
from viewmill.operators.ordering import top_k_per_group
from viewmill.sources.storage import Stage, scratch

UNDETERMINED_LANGUAGE = "und"
WINDOW_CHARACTERS = 2000

# The row index and n-gram hash are packed into 32 bits, leaving about two million hash values.
_ROW_BITS = (SLICE_ROWS - 1).bit_length()

_OTHER, _MARK, _LETTER = range(3)
_COMBINING_MARKS = [
    code for code in range(0x3100) if unicodedata.category(chr(code)).startswith("M")
]

# Passages of these lengths are extracted from each sampled text so that the model also trains on short inputs.
_PASSAGE_CHARACTERS = (16, 64)
_FITTING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `weights` has one row per sorted n-gram hash in `grams` and one column per language."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    texts_per_language: int = 1000,
    landmarks: int = 512,
    longest_gram: int = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `texts_per_language` distinct texts per language.

    Sampling is based on a hash of the text, so it is independent of ids, row order, duplicates and other columns. Rows
    with no language or no letters are skipped; if no rows remain, the model has no languages. Texts are read in full
    regardless of length, and any of them may become a landmark.
    """
    if landmarks > SLICE_ROWS:
        raise ValueError(f"At most {SLICE_ROWS} landmarks are supported")
    with scratch(labelled.sparkSession) as stage:
        sample, languages = _sample_per_language(
            labelled, texts_per_language, landmarks, seed, stage
        )
        if not languages:
            return LanguageModel(
                (), longest_gram, np.empty(0, np.uint32), np.empty((0, 0), np.float32)
            )
        examples = stage(_with_passages(sample, seed))
        landmark_texts = top_k_per_group(
            examples, ["lang"], ["draw"], landmarks // len(languages), "rank"
        )
        landmark_matrix = _collect_landmark_presence(landmark_texts, longest_gram)
        moments = _moments(examples, landmark_matrix, languages, longest_gram)

    gram_matrix = moments[:, : landmark_matrix.height]
    targets = moments[:, landmark_matrix.height :]
    penalty = ridge * spectrum_kernel(landmark_matrix, landmark_matrix) + 1e-6 * np.eye(
        landmark_matrix.height
    )
    coefficients = np.linalg.solve(gram_matrix + penalty, targets)
    weights = landmark_matrix.transposed_times(coefficients / _norms(landmark_matrix))
    return LanguageModel(
        languages, longest_gram, landmark_matrix.columns(), weights.astype(np.float32)
    )


def predict_language(
    text: ColumnOrName, model: LanguageModel, window: int = WINDOW_CHARACTERS
) -> Column:
    """Return a struct of the whole text's predicted language, `lang_pred`, and the regression's confidence, `score`.

    Each text is split into equal windows of at most `window` characters, weighted by their number of distinct n-grams,
    so the score does not decrease with text length.

    Text in a script not seen in training scores near 0. The result is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken alphabetically.
    Only this column is read and rows are scored independently, so duplicates agree and empty input stays empty.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classes = build_character_classes()
        labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        for texts in batches:
            for rows in iter_slices(texts, 2**22):
                scores, has_letter = _compute_pooled_scores(
                    texts[rows], model, window, classes
                )
                scores = np.column_stack(
                    [scores, np.where(has_letter, -np.inf, np.inf)]
                )
                score = np.where(
                    has_letter, scores.max(axis=1).clip(0, 1).round(4), 0.0
                )
                yield pa.StructArray.from_arrays(
                    [labels.take(scores.argmax(axis=1)), score], ["lang_pred", "score"]
                )

    return predict(F.make_valid_utf8(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of `languages` (by default, any of the model's languages).

    Texts that are null, have no letters or score below `min_score` are dropped. A model with no languages cannot
    classify text, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    prediction = predict_language("text", model)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def spectrum_kernel(left: SparseBinaryMatrix, right: SparseBinaryMatrix) -> np.ndarray:
    """Compute the normalised blended-spectrum presence kernel between two sets of texts."""
    return left.overlaps(right) / (_norms(left) * _norms(right).T)


def compute_ngram_presence(
    texts: pa.Array, longest_gram: int, classes: np.ndarray
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Return the n-gram presence matrix and a mask of the texts that contain a letter.

    Texts are first lower-cased and normalised to a single space around each word.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    bounds = offsets(np.fromiter(map(len, padded), np.int64))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_classes = classes.take(code_points)
    in_word = char_classes != _OTHER
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[bounds[:-1]] = True
    code_points = np.where(in_word, code_points, ord(" "))[keep_mask]
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(bounds))[keep_mask]

    cells = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, longest_gram + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint32(0x9E3779B1)
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA6B)
        end_rows = rows[length - 1 :]
        cells.append(
            (hashes >> _ROW_BITS << _ROW_BITS | end_rows)[
                end_rows == rows[: len(end_rows)]
            ]
        )
    return (
        SparseBinaryMatrix.of(np.concatenate(cells), _ROW_BITS, len(texts)),
        np.maximum.reduceat(char_classes, bounds[:-1]) == _LETTER,
    )


def build_character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a combining mark or neither."""
    classes = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    ) * np.uint8(_LETTER)
    classes[_COMBINING_MARKS] = _MARK
    return classes


def _compute_pooled_scores(
    texts: pa.Array, model: LanguageModel, window: int, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's per-language scores and whether it contains a letter. Windows without letters are ignored."""
    chunks, text_indices = [], []
    for row, text in enumerate(texts.fill_null("").to_pylist()):
        n_windows = -(-len(text) // window)
        chunks += [
            text[len(text) * i // n_windows : len(text) * (i + 1) // n_windows]
            for i in range(n_windows)
        ]
        text_indices += [row] * n_windows
    windows = pa.array(chunks, pa.large_string())
    score_sums = np.zeros((len(texts), len(model.languages)))
    weight_sums = np.zeros((len(texts), 1))
    for rows in iter_slices(windows, 2**19):
        presence, has_letter = compute_ngram_presence(
            windows[rows], model.longest_gram, classes
        )
        weight = (presence.sizes() * has_letter)[:, None]
        np.add.at(
            score_sums,
            text_indices[rows],
            weight * presence.times(model.grams, model.weights) / _norms(presence),
        )
        np.add.at(weight_sums, text_indices[rows], weight)
    return score_sums / weight_sums.clip(1), weight_sums[:, 0] > 0


def _collect_landmark_presence(
    landmarks: DataFrame, longest_gram: int
) -> SparseBinaryMatrix:
    """Collect the landmarks' n-gram presence matrix to the driver.

    Executors extract the n-grams, so the data collected per landmark is bounded by the hash space, not by text length.
    """

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = build_character_classes()
        for batch in split_batches(batches, 2**19):
            presence, _ = compute_ngram_presence(batch["text"], longest_gram, classes)
            yield pa.record_batch(
                {
                    "draw": batch["draw"].take(presence.rows),
                    "gram": presence.items.astype(np.int32),
                }
            )

    ngrams = (
        landmarks.select("text", "draw")
        .mapInArrow(extract_ngrams, "draw long, gram int")
        .toArrow()
    )
    text_hashes, rows = np.unique(ngrams["draw"], return_inverse=True)
    return SparseBinaryMatrix.of(
        (ngrams["gram"].to_numpy() << _ROW_BITS | rows).astype(np.uint32),
        _ROW_BITS,
        len(text_hashes),
    )


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int, seed: int, stage: Stage
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a sample of texts for each language, and the sorted languages.

    Only hashes are ranked; a second scan then fetches the texts at or below each language's cutoff hash.
    """
    texts = project(
        labelled,
        "lang",
        text=F.make_valid_utf8("text"),
        draw=seeded_uniform(seed, "text"),
    )
    valid_texts = texts.filter(F.col("lang").isNotNull() & _has_letter("text"))
    hashes = stage(valid_texts.select("lang", "draw").distinct())
    counts = dict(hashes.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(
            f"Every language needs a landmark, but there are more than {max_languages} languages"
        )
    # Hashes are uniform, so prefilter to about twice the sample size before shuffling each language to a single task.
    candidates = hashes.filter(
        F.col("draw") * map_values("lang", counts, 0) < 2 * sample_size + 100
    )
    cutoffs = summarise(
        top_k_per_group(candidates, ["lang"], ["draw"], sample_size, "rank"),
        "lang",
        cutoff=F.max("draw"),
    )
    sample = valid_texts.join(F.broadcast(cutoffs), "lang").filter(
        F.col("draw") <= F.col("cutoff")
    )
    return sample.select("lang", "text"), tuple(sorted(counts))


def _with_passages(sample: DataFrame, seed: int) -> DataFrame:
    def extract_passage(length: int) -> Column:
        start = F.pmod(
            seeded_hash(seed + length, "text"),
            F.greatest(F.length("text") - length, F.lit(1)),
        )
        return F.substr("text", start.cast("int") + 1, F.lit(length))

    examples = project(
        sample,
        "lang",
        text=F.explode(F.array("text", *map(extract_passage, _PASSAGE_CHARACTERS))),
    )
    return (
        examples.filter(_has_letter("text"))
        .distinct()
        .withColumn("draw", seeded_hash(seed + 1, "text"))
    )


def _moments(
    examples: DataFrame,
    landmark_matrix: SparseBinaryMatrix,
    languages: tuple[str, ...],
    longest_gram: int,
) -> np.ndarray:
    """Return `[K'K | K'Y]`, where `K` is the example-landmark kernel and `Y` holds the one-hot language labels."""
    shape = (landmark_matrix.height, landmark_matrix.height + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = build_character_classes()
        total = np.zeros(shape)
        for batch in split_batches(batches, 2**19):
            similarities = spectrum_kernel(
                compute_ngram_presence(batch["text"], longest_gram, classes)[0],
                landmark_matrix,
            )
            one_hot_labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += similarities.T @ np.hstack([similarities, one_hot_labels])
        yield pa.record_batch({"moments": from_matrix(total.reshape(1, -1))})

    partial_sums = (
        examples.repartition(_FITTING_TASKS)
        .mapInArrow(accumulate, "moments array<double>")
        .toArrow()
    )
    return (
        to_matrix(partial_sums["moments"], shape[0] * shape[1])
        .sum(axis=0)
        .reshape(shape)
    )


def _norms(presence: SparseBinaryMatrix) -> np.ndarray:
    return np.sqrt(presence.sizes())[:, None]


def _has_letter(column: str) -> Column:
    return F.col(column).rlike(r"\p{L}")
