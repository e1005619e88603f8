"""Detects license notices and SPDX tags in text and assigns each text a license category.

A single Aho-Corasick automaton matches all notice phrases and tags in one pass over the words of a text. The expression
following each tag is converted to postfix notation with the shunting-yard algorithm and then evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from viewmill.functions.columns import ColumnOrName
from viewmill.llm.words import iter_slices

# License labels by category, from least to most restrictive. Unlisted labels are categorized as "unknown".
LICENSES_BY_CATEGORY = {
    "permissive": (
        "mit",
        "apache-2",
        "bsd-2-clause",
        "bsd-3-clause",
        "isc",
        "zlib",
        "unlicense",
        "cc0",
        "cc-by",
    ),
    "weak-copyleft": ("lgpl-2", "lgpl-2.1", "lgpl-3", "mpl-2", "epl-2"),
    "copyleft": ("gpl-2", "gpl-3", "agpl-3", "cc-by-sa"),
    "restricted": ("cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"),
    "unknown": (),
    "proprietary": ("all-rights-reserved",),
}
LICENSE_CATEGORIES = tuple(LICENSES_BY_CATEGORY)

# Exceptions that let other works link to a copyleft work.
LINKING_EXCEPTIONS = (
    "classpath-exception-2.0",
    "gcc-exception-3.1",
    "linux-syscall-note",
    "llvm-exception",
)

# Maps common notice phrases to their license labels.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "under the isc license": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license 2": "epl-2",
    **{
        f"gnu {name} public license {wording}{version}": f"{family}-{version}"
        for family, name, versions in (
            ("gpl", "general", ("2", "3")),
            ("lgpl", "lesser general", ("2.1", "3")),
            ("agpl", "affero general", ("3",)),
        )
        for version in versions
        for wording in (
            "v",
            "version ",
            "as published by the free software foundation either version ",
        )
    },
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

TAG_SCORE = 1.0
NOTICE_SCORE = 0.8
BROKEN_TAG_SCORE = 0.3

_SPDX_TAG = "spdx license identifier"
_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_STRICTNESS = {
    label: LICENSE_CATEGORIES.index(category)
    for category, labels in LICENSES_BY_CATEGORY.items()
    for label in labels
}

# Words are runs of digits, letters and non-ASCII bytes. This table lowercases them and maps all other bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SPDX_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:((?:(?!spdx-license-identifier|--)[\w.+:() \t-])*)", re.IGNORECASE
)

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64()})
        ),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(
    text: ColumnOrName, notices: Mapping[str, str] = NOTICE_PHRASES
) -> Column:
    """Scan the full text for license information and return a struct column with these fields:

    - `n_words`: the word count.
    - `notices`: every phrase match, with its zero-based word offset. Matching ignores case and punctuation, and
      matches may overlap.
    - `expressions`: the expression after each `SPDX-License-Identifier:`. Malformed ones are categorized as "unknown".
    - `labels`: the distinct, sorted license labels from both notices and expressions.
    - `terms`: the most restrictive of `LICENSE_CATEGORIES` among the tags, or among the notices if there is no tag.
      Null if there are neither.
    - `score`: the confidence of the strongest match, or 0 if there is none.

    Null text is treated as empty. Only this column is read and rows are processed independently, so duplicate rows get
    identical results and empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in (*notices, _SPDX_TAG):
            words = phrase.encode().translate(_WORD_BYTES).split()
            automaton.add_word(_pad_with_spaces(words), (phrase, len(words)))
        automaton.make_automaton()
        for batch in batches:
            for row_slice in iter_slices(batch):
                contents = batch[row_slice].fill_null("").cast(pa.binary()).to_pylist()
                yield pa.array(
                    [_scan_text(content, automaton, notices) for content in contents],
                    _SCAN_RESULT_TYPE,
                )

    return scan(text)


def evaluate_license_expression(expression: str) -> tuple[str, set[str]]:
    """Return the category and labels of a license expression. Raise ValueError if it is malformed.

    OR offers a choice, so the less restrictive operand applies; AND requires both, so the more restrictive one applies.
    WITH attaches an exception to a single license, and a linking exception downgrades copyleft to weak copyleft.
    """
    labels: set[str] = set()

    def resolve_rank(operand: str | int) -> int:
        if isinstance(operand, int):
            return operand
        labels.add(label := _normalize_spdx_id(operand))
        return _get_restrictiveness_rank(label)

    operands: list[str | int] = []
    for token in to_postfix(expression):
        if token not in _OPERATOR_PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token != "with":
            operands.append(
                (min if token == "or" else max)(resolve_rank(left), resolve_rank(right))
            )
        elif isinstance(left, str) and isinstance(right, str):
            is_downgraded = (
                LICENSE_CATEGORIES[resolve_rank(left)] == "copyleft"
                and right in LINKING_EXCEPTIONS
            )
            operands.append(
                LICENSE_CATEGORIES.index("weak-copyleft")
                if is_downgraded
                else resolve_rank(left)
            )
        else:
            raise ValueError(
                f"WITH needs one licence and one exception in {expression!r}"
            )
    return LICENSE_CATEGORIES[resolve_rank(operands.pop())], labels


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase tokens in postfix order. Raise ValueError if it is malformed."""
    output: list[str] = []
    operators: list[str] = []
    expects_operand = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if expects_operand == (token in _OPERATOR_PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r} in {expression!r}")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operators
                and operators[-1] != "("
                and _OPERATOR_PRECEDENCE[operators[-1]]
                >= _OPERATOR_PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                raise ValueError(f"Unopened bracket in {expression!r}")
    if expects_operand or "(" in operators:
        raise ValueError(f"Unfinished expression {expression!r}")
    return output + operators[::-1]


def _scan_text(
    content: bytes, automaton: ahocorasick.Automaton, notices: Mapping[str, str]
) -> dict:
    normalized = content.translate(_WORD_BYTES)
    words = normalized.split()
    matches = sorted(_iter_phrase_matches(_pad_with_spaces(words), automaton))
    matched_notices = [
        {"phrase": phrase, "label": notices[phrase], "word": offset}
        for offset, phrase in matches
        if phrase != _SPDX_TAG
    ]
    expressions = _extract_spdx_expressions(
        content,
        normalized,
        [offset for offset, phrase in matches if phrase == _SPDX_TAG],
    )

    labels = {notice["label"] for notice in matched_notices}
    score = NOTICE_SCORE if matched_notices else 0.0
    # "All rights reserved" also precedes most open-source licenses, so it only counts when no other license is found.
    ranks = (
        []
        if expressions
        else [
            _get_restrictiveness_rank(label)
            for label in labels - set(LICENSES_BY_CATEGORY["proprietary"]) or labels
        ]
    )
    for expression in expressions:
        try:
            (category, expression_labels), score = (
                evaluate_license_expression(expression),
                TAG_SCORE,
            )
        except ValueError:
            category, expression_labels, score = (
                "unknown",
                set(),
                max(score, BROKEN_TAG_SCORE),
            )
        labels |= expression_labels
        ranks.append(LICENSE_CATEGORIES.index(category))
    return {
        "n_words": len(words),
        "notices": matched_notices,
        "expressions": expressions,
        "labels": sorted(labels),
        "terms": LICENSE_CATEGORIES[max(ranks)] if ranks else None,
        "score": score,
    }


def _iter_phrase_matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, str]]:
    """Yield (word offset, phrase) per match. Matches are ordered by end position, so each space is counted once."""
    prev_end = n_spaces = 0
    for end, (phrase, n_words) in automaton.iter(padded_text):
        n_spaces += padded_text.count(" ", prev_end, end)
        prev_end = end
        yield n_spaces - n_words, phrase


def _extract_spdx_expressions(
    content: bytes, normalized: bytes, tag_offsets: list[int]
) -> list[str]:
    """Extract the expression after the SPDX tag at each word offset, up to the end of the line or comment."""
    word_ends = (
        [word.end() for word in re.finditer(rb"[^ ]+", normalized)]
        if tag_offsets
        else []
    )
    matches = (
        _SPDX_EXPRESSION_PATTERN.match(
            content, word_ends[offset + _SPDX_TAG.count(" ")]
        )
        for offset in tag_offsets
    )
    return [match[1].decode().strip(" \t.") for match in matches if match]


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that phrases only match on word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _normalize_spdx_id(identifier: str) -> str:
    """Normalize an SPDX identifier to a label, e.g. `gpl-3.0-or-later` to `gpl-3` and `cc-by-nc-4.0` to `cc-by-nc`."""
    suffix_pattern = (
        r"-\d\.\d$" if identifier.startswith("cc") else r"(\.0)?(\+|-only|-or-later)?$"
    )
    return re.sub(suffix_pattern, "", identifier) or identifier


def _get_restrictiveness_rank(label: str) -> int:
    return _STRICTNESS.get(label, LICENSE_CATEGORIES.index("unknown"))
