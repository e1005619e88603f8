"""Converts texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmill.llm.words import split_words

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion, with spelling variants separated by slashes.
UNITS = """
    millimeter/millimeters/millimetre/millimetres/mm centimeter/centimeters/centimetre/centimetres/cm
    meter/meters/metre/metres/m kilometer/kilometers/kilometre/kilometres/km inch/inches foot/feet/ft yard/yards
    mile/miles milligram/milligrams/mg gram/grams/g kilogram/kilograms/kg ton/tons/tonne/tonnes ounce/ounces/oz
    pound/pounds/lb/lbs milliliter/milliliters/millilitre/millilitres/ml liter/liters/litre/litres/l gallon/gallons
    pint/pints cup/cups second/seconds/sec minute/minutes/min hour/hours/hr/h day/days week/weeks month/months
    year/years mph kph cent/cents dollar/dollars/usd euro/euros/eur yen rupee/rupees percent degree/degrees
""".split()

# Common sentence-initial English words, which are not treated as names even when capitalized.
SENTENCE_STARTERS = """
    a an the this that these those i you he she it we they his her its their our my your there each every all some no
    what which who whom whose when where why how if then so but and or after before while because in on at by for from
    to of with is are was were do does did can could will would should find calculate compute solve given suppose let
""".split()

# Non-ASCII symbols, punctuation and currency signs, which delimit tokens like their ASCII counterparts.
_UNICODE_PUNCTUATION_PATTERN = "[ -¿×÷ -⃏　-〿]"

# Matches one character and its combining marks in a script written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)

_TOKEN_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Tokens:
    """The value hash, kind and text index of each token. Text `t` starts at token `bounds[t]`."""

    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return each token's match key: the value hash for a word, or the kind for a placeholder."""
        return np.where(self.kinds == WORD, self.values, self.kinds)


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal tokens (lowercased, without punctuation) and the template tokens of the texts.

    A token starting with a digit is a number, and a capitalized token is a name. Multi-token values such as "1,250.50"
    and "Mary Ann" are merged into one placeholder. In scripts written without spaces, each character is a token.
    """
    normalized = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    normalized = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    cased = split_words(normalized, _TOKEN_BYTES)
    lowercased = split_words(pc.utf8_lower(normalized), _TOKEN_BYTES)
    values = lowercased.hashes()
    text_indices = lowercased.owners()
    literal_tokens = Tokens(
        values, np.zeros(len(values), np.uint8), text_indices, lowercased.bounds
    )

    data = np.frombuffer(cased.data, np.uint8)
    kinds = (cased.leading_bytes() != lowercased.leading_bytes()) * np.uint8(NAME)
    kinds[data[cased.starts] <= ord("9")] = NUMBER
    spelling_hashes, canonical_hashes, lexicon_kinds = _build_lexicon()
    lexicon_idx = (
        pc.index_in(values, pa.array(spelling_hashes)).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(lexicon_idx >= 0)
    values = values.copy()
    values[matched], kinds[matched] = (
        canonical_hashes[lexicon_idx[matched]],
        lexicon_kinds[lexicon_idx[matched]],
    )

    pairs = np.flatnonzero((kinds[:-1] != WORD) & (kinds[:-1] == kinds[1:]))
    is_adjacent = (cased.starts[pairs + 1] == cased.ends[pairs] + 1) & (
        text_indices[pairs + 1] == text_indices[pairs]
    )
    is_start = np.ones(len(values), bool)
    is_start[pairs[is_adjacent & (kinds[pairs] != UNIT)] + 1] = False
    starts = np.flatnonzero(is_start)
    bounds = np.searchsorted(starts, lowercased.bounds)
    return literal_tokens, Tokens(
        np.add.reduceat(values, starts), kinds[starts], text_indices[starts], bounds
    )


def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spelling hashes, canonical-form hashes and kinds of the lexicon entries."""
    entries = [
        *((word, word, WORD) for word in SENTENCE_STARTERS),
        *((word, word, NUMBER) for word in NUMBER_WORDS),
        *((spelling, unit, UNIT) for unit in UNITS for spelling in unit.split("/")),
    ]
    spellings, canonical_forms, kinds = zip(*entries)
    return (
        split_words(pa.array(spellings)).hashes(),
        split_words(pa.array(canonical_forms)).hashes(),
        np.uint8(kinds),
    )
