import random
import re

import pytest

from tests.llm.corpus import documents, fold, generate_text, with_conflicting_columns
from tests.support.tables import append_table_files
from viewmill.llm.licenses import (
    NOTICE_PHRASES,
    evaluate_license_expression,
    scan_licenses,
    to_postfix,
)
from viewmill.llm.queries import BASE_NOTICES, license_report

TEXT_FRAGMENTS = [
    *[
        "Under the MIT License",
        "under_the-mit\nlicense",
        "Apache License, Version 2",
        "apache license version 20",
    ],
    *[
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "é",
        "İ",
        "\xa0",
        "\0",
        ".0",
        " ",
        " ",
        " ",
        "\n",
        "—",
    ],
]


def collect_license_scans(spark, *texts):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", scan_licenses("text")).collect())
    ]


def test_license_report_matches_brute_force_phrase_search(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "cc by nc cc by nc",
        "cc by nc cc by nc",
        generate_text("long", 300_000) + " CC-BY-NC",
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    report_rows = sorted(
        license_report(spark, append_table_files(tmp_path, documents=rows)).collect()
    )
    assert (
        len(report_rows) == len(texts) and sum(row.n_base for row in report_rows) > 100
    )
    for text, row in zip(texts, report_rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
        matches = [
            (start, NOTICE_PHRASES[phrase])
            for phrase, phrase_words in zip(BASE_NOTICES, map(str.split, BASE_NOTICES))
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


@pytest.mark.parametrize(
    ("expression", "terms", "labels"),
    [
        ("MIT", "permissive", "mit"),
        ("MIT OR GPL-3.0-only", "permissive", "gpl-3 mit"),
        ("MIT or Apache-2.0 AND GPL-2.0+", "permissive", "apache-2 gpl-2 mit"),
        (
            "(MIT OR Apache-2.0) AND LGPL-2.1-or-later",
            "weak-copyleft",
            "apache-2 lgpl-2.1 mit",
        ),
        ("MIT AND GPL-2.0 WITH Classpath-exception-2.0", "weak-copyleft", "gpl-2 mit"),
        ("GPL-3.0 WITH Some-exception", "copyleft", "gpl-3"),
        (
            "((CC-BY-NC-4.0)) OR LicenseRef-mine",
            "restricted",
            "cc-by-nc licenseref-mine",
        ),
        ("(" * 5000 + "CC0-1.0" + ")" * 5000, "permissive", "cc0"),
    ],
    ids=lambda value: value[:40],
)
def test_expression_evaluation_respects_operator_precedence(expression, terms, labels):
    assert evaluate_license_expression(expression) == (terms, set(labels.split()))


def test_postfix_order():
    assert (
        to_postfix("a OR b AND c WITH d OR (e OR f) AND g")
        == "a b c d with and or e f or g and or".split()
    )


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "MIT ISC", "(MIT", "MIT)", "()", "(a OR b) WITH c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_license_expression(expression)


def test_spdx_tags_take_precedence_over_notices(spark):
    cases = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */ AND more": (
            ["gpl-2", "mit"],
            "permissive",
            1.0,
        ),
        "<!-- spdx-license-identifier: ISC -->\nGNU General Public License v3": (
            ["gpl-3", "isc"],
            "permissive",
            1.0,
        ),
        "SPDX-License-Identifier: MIT SPDX-License-Identifier: MPL-2.0.": (
            ["mit", "mpl-2"],
            "weak-copyleft",
            1.0,
        ),
        "SPDX-License-Identifier: MIT OR\nISC": ([], "unknown", 0.3),
        "All rights reserved. Released under the MIT License.": (
            ["all-rights-reserved", "mit"],
            "permissive",
            0.8,
        ),
        "All rights reserved.": (["all-rights-reserved"], "proprietary", 0.8),
        "Under the GNU General Public License, version 3.": (
            ["gpl-3"],
            "copyleft",
            0.8,
        ),
        "What is an SPDX license identifier? Submit license version 2.": (
            [],
            None,
            0.0,
        ),
        None: ([], None, 0.0),
    }
    assert [
        (scan.labels, scan.terms, scan.score)
        for scan in collect_license_scans(spark, *cases)
    ] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert collect_license_scans(spark) == []
