import random
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import get_dataset_dir, read_dataset_rows, append_table_files
from viewmill.llm.language_id import (
    build_character_classes,
    fit_language_model,
    compute_ngram_presence,
    filter_by_language,
    spectrum_kernel,
    predict_language,
)
from viewmill.llm.queries import document_languages

SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "open": "ka ti mu no ra".split(),
    "shut": "ak it um on ar".split(),
    "far": "да ни ко му".split(),
}


def sentence(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


LABELLED_ROWS = [
    (doc_id, sentence(lang, doc_id), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "open"),
        (1, "12 34", "digits"),
        (2, "kati", None),
        *[LABELLED_ROWS[0]] * 100,
    ]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, LABELLED_ROWS + edge_case_rows, SCHEMA)
        ),
        texts_per_language=20,
        landmarks=60,
    )


def collect_predictions(spark, model, *texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", predict_language("text", model)
    )
    return [row[1] for row in sorted(predictions_df.collect())]


def test_spectrum_kernel_computes_normalized_ngram_overlap():
    texts = {
        "Abab, AB!": " abab ab ",
        "ba  ab": " ba ab ",
        "Éa 7 कि": " éa कि ",
        "": " ",
    }
    ngram_sets = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in texts.values()
    ]
    presence, has_letter = compute_ngram_presence(
        pa.array(list(texts)), 3, build_character_classes()
    )
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(spectrum_kernel(presence, presence), expected)
    assert has_letter.tolist() == [True, True, True, False]


def test_predicts_language_of_unseen_texts(spark, model):
    languages = [*SYLLABLES] * 20
    predictions = collect_predictions(
        spark,
        model,
        *[sentence(lang, -1 - seed, 8).upper() for seed, lang in enumerate(languages)],
    )
    assert model.languages == ("far", "open", "shut")
    assert [prediction.lang_pred for prediction in predictions] == languages
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_prediction_handles_letterless_unknown_script_and_long_texts(spark, model):
    *letterless, unknown_script, long_prefix = collect_predictions(
        spark,
        model,
        None,
        "",
        "12 ½ 😀 \u0301",
        "这是一个句子没有人认识它",
        "1 " * 10**6 + sentence("far", 0),
    )
    assert letterless == [("und", 0.0)] * 3
    assert unknown_script.lang_pred in model.languages and unknown_script.score < 0.1
    assert long_prefix.lang_pred == "far"


def test_predictions_match_dense_kernel_ridge_regression(spark):
    # Each text fits in a single passage, so every example is a landmark and the regression is exact.
    lang_by_text = {text[:15]: lang for _, text, lang in LABELLED_ROWS[:30]}
    unseen_texts = [sentence(lang, -1, 12) for lang in SYLLABLES]
    fitted_model = fit_language_model(
        documents(spark, lang_by_text.items(), "text string, lang string"), landmarks=30
    )

    def compute_dense_kernel(texts):
        def extract_ngrams(text):
            padded = f" {' '.join(text.split())} "
            return {
                padded[i : i + n]
                for n in range(1, 5)
                for i in range(len(padded) - n + 1)
            }

        pairs = [
            [
                (extract_ngrams(text), extract_ngrams(train_text))
                for train_text in lang_by_text
            ]
            for text in texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    one_hot_labels = np.array([*lang_by_text.values()])[:, None] == np.array(
        fitted_model.languages
    )
    scores = compute_dense_kernel(unseen_texts) @ np.linalg.solve(
        compute_dense_kernel(lang_by_text) + 0.1 * np.eye(30), one_hot_labels
    )
    predictions = collect_predictions(spark, fitted_model, *unseen_texts)
    assert [prediction.lang_pred for prediction in predictions] == [
        fitted_model.languages[i] for i in scores.argmax(axis=1)
    ]
    assert [prediction.score for prediction in predictions] == pytest.approx(
        scores.max(axis=1).clip(0, 1), abs=2e-4
    )


def test_long_texts_can_be_landmarks(spark):
    suffix = "qz xj"
    rows = [(0, f"{sentence('open', 0, 3000)} {suffix}", "open")]
    model_ngrams = fit_language_model(documents(spark, rows, SCHEMA)).grams
    assert set(
        compute_ngram_presence(pa.array([suffix]), 4, build_character_classes())[
            0
        ].items
    ) <= set(model_ngrams)


def test_long_varied_text_scores_like_its_prefix_and_passes_filter(spark, model):
    rng = random.Random(0)
    rare_words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(11_000)]
    long_text = " ".join(f"{sentence('open', word, 8)} {word}" for word in rare_words)
    full_pred, prefix_pred = collect_predictions(
        spark, model, long_text, long_text[:2000]
    )
    assert (
        len(long_text) > 500_000
        and full_pred.lang_pred == "open"
        and full_pred.score == pytest.approx(prefix_pred.score, abs=0.03)
    )
    assert filter_by_language(documents(spark, [(1, long_text)]), model).count() == 1


def test_filter_returns_matching_rows_unchanged(spark, model):
    rows = [
        (1, sentence("open", 1)),
        (1, sentence("open", 1)),
        (None, sentence("far", 2)),
        (3, None),
        (4, "这是一个句子"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert sorted(
        row.text for row in filter_by_language(docs_df, model).collect()
    ) == sorted(text for _, text in rows[:3])
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["far"]).collect()
    ] == [None]
    assert_conflicting_columns_preserved(filter_by_language(docs_df, model))


def test_empty_model_predicts_undetermined_and_drops_only_letterless_texts(spark):
    empty_model = fit_language_model(documents(spark, [], SCHEMA))
    assert collect_predictions(spark, empty_model, "words", None) == [("und", 0.0)] * 2
    assert collect_predictions(spark, empty_model) == []
    assert filter_by_language(
        documents(spark, [(1, "words"), (2, "12")]), empty_model
    ).collect() == [(1, "words")]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_dataset_rows(get_dataset_dir("sf0.01"), "documents")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    poisoned_rows = [
        row | {"lang": "leaked"} if row["doc_id"] in held_out_labels else row
        for row in rows
    ]
    predictions = document_languages(
        spark, append_table_files(tmp_path, documents=poisoned_rows)
    ).collect()
    assert len(predictions) == len(rows) and {
        row.doc_id for row in predictions if row.held_out
    } == set(held_out_labels)
    assert sum(
        row.lang_pred == held_out_labels.get(row.doc_id) for row in predictions
    ) >= 0.99 * len(held_out_labels)
