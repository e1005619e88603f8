"""Detects and redacts PII and secrets using only built-in column functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby context words raise
or lower each span's score. The patterns use possessive quantifiers and match only from the start of a character run, so
they take linear time and constant stack depth on texts of any length.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, clip, fill_null, record

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "dummy",
    "placeholder",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. `score` is the base score of a valid match with no context words nearby.

    `trigger` is a cheap prefilter regex that must match any text that `pattern` matches; other texts are skipped.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        _array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN without spaces is 1 mod 97, with its first four characters moved to the end and A as 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.when(
        _make_digit_count_validator(min_digits, max_digits)(match),
        passes_luhn(_extract_digits(match)),
    ).otherwise(False)


def _is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: fill_null(octet.try_cast("int"), 256) <= 255,
    )


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(match, F.lit(":(?=:)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telephone",
    "téléphone",
    "telefon",
    "teléfono",
)
_NETWORK_CONTEXT_WORDS = ("ip", "address", "host", "client", "login", "server")

# Valid matches from these recognizers meet the default threshold regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        ("email", "mail", "contact", "write", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        0.8,
        _NETWORK_CONTEXT_WORDS,
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        0.85,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        0.8,
        _PHONE_CONTEXT_WORDS,
        _make_digit_count_validator(8, 15),
    ),
)

# Recognizers with a base score below 0.5 need a context word to meet the default threshold.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})(?!\w)",
        "[0-9]",
        0.9,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        _is_iban,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        0.4,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]",
        0.5,
        ("ssn", "social security", "taxpayer"),
        _is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        ":",
        0.6,
        _NETWORK_CONTEXT_WORDS,
        _is_ipv6,
    ),
    Recognizer(
        "access_key",
        r"A[KS]IA(?<!\w{5})[A-Z0-9]{16}(?!\w)",
        "A[KS]IA",
        0.9,
        ("key", "access", "credentials"),
    ),
    Recognizer(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?(?=[\w/+-]{0,64}[0-9])[\w/+-]{8,}+["']?""",
        "[0-9]",
        0.7,
        ("login", "user", "auth", "credentials"),
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_pii_spans(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of `(kind, start, end, score)` spans, ordered by recognizer and then by position.

    Offsets are zero-based code point positions with an exclusive end. Matches of one kind are leftmost and do not
    overlap; a match that fails validation is dropped without retrying its substrings. Different kinds may overlap. Null
    or empty text has no spans, and long text is not truncated. Only this column is read and rows are evaluated
    independently, so duplicate rows get identical results and empty input gives empty output.
    """
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))
    non_null_text = fill_null(text, "")

    def run_recognizers(trigger_hits: Column) -> Column:
        return F.concat(
            *[
                F.when(
                    trigger_hits[triggers.index(recognizer.trigger)],
                    _find_recognizer_spans(non_null_text, recognizer),
                ).otherwise(_empty_spans())
                for recognizer in recognizers
            ]
        )

    spans = _evaluate_once(
        F.array(*[non_null_text.rlike(trigger) for trigger in triggers]),
        run_recognizers,
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def redact(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span with its kind, such as `[EMAIL]`. Overlapping spans are merged. Null text stays null."""

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), label),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32_text) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), suffix
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
        inputs = record(
            wide=F.encode(text, "UTF-32"),
            covered=_scan(sorted_spans["end"], F.greatest),
        )
        return _evaluate_once(
            inputs,
            lambda evaluated: replace_spans(
                evaluated["wide"], sorted_spans, evaluated["covered"]
            ),
        )

    sortable_spans = F.transform(
        spans,
        lambda span: record(start=span["start"], end=span["end"], kind=span["kind"]),
    )
    return _evaluate_once(F.sort_array(sortable_spans), redact_sorted_spans)


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find one recognizer's spans. Spark returns no match offsets, so they are derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, index: Column) -> Column:
                end = ends[index + 1]
                score = _score(recognizer, gaps[index], gaps[index + 1])
                span = record(
                    kind=recognizer.kind,
                    start=end - F.length(match),
                    end=end,
                    score=score,
                )
                return F.when(recognizer.confirm(match), span)

            return F.array_compact(F.transform(matches, build_span))

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return _evaluate_once(
            _scan(segment_lengths, lambda acc, length: acc + length), build_spans
        )

    def locate_if_matched(matches: Column) -> Column:
        spans = _evaluate_once(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(_empty_spans())

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _score(recognizer: Recognizer, text_before: Column, text_after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(text_before, window_size), F.left(text_after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    evidence = contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    return _evaluate_once(
        F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6),
        lambda score: clip(score, 0.0, 1.0),
    )


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix scan of an integer array with an associative function, including the initial 0.

    Appending to an array copies it, so the values are scanned in blocks of roughly sqrt(n) elements.
    """

    def merge(acc: Column, value: Column) -> Column:
        return combine(acc, value)

    def scan_block(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.array_append(acc, merge(F.element_at(acc, -1), value)),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            results = F.transform(
                blocks,
                lambda block, index: F.slice(
                    scan_block(block, prefixes[index]), 2, F.size(block)
                ),
            )
            return F.array_prepend(F.flatten(results), 0)

        return _evaluate_once(
            scan_block(
                F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge)),
                F.lit(0),
            ),
            scan_from_prefixes,
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = F.sqrt(F.size(array)).cast("int") + 16
        return F.transform(
            F.sequence(F.lit(0), F.size(array), block_size),
            lambda start: F.slice(array, start + 1, block_size),
        )

    return _evaluate_once(_evaluate_once(values, split_into_blocks), scan_all_blocks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`; inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_SCHEMA)
