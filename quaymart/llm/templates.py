"""Convert texts to templates by replacing numbers, units and names with typed placeholders, retaining their values."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from quaymart.llm import arrays
from quaymart.llm.words import Words, to_code_points

LITERAL, NUMBER, UNIT, NAME, _UNIT_SYMBOL, _FUNCTION_WORD = range(6)
# A view masks all slot types up to and including its own. Names are detected by capitalisation, so the
# view that leaves them unmasked is the one that matches a question written in a different letter case.
VIEWS = (LITERAL, UNIT, NAME)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
billion dozen""".split()
# Units of length, mass, volume, time, money and physics. Plurals ending in "s" also match.
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard
mile acre hectare milligram gram kilogram tonne ton ounce pound milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year cent dollar euro yen rupee percent degree watt volt joule calorie""".split()
# Abbreviations treated as units only when they directly follow a number.
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph usd eur gbp kb mb gb".split()
# Words that often start a sentence or a question and are never treated as names.
FUNCTION_WORDS = """a after all an and are as assume at because before but by calculate can compute consider determine
did do does during each every explain find for from given has have he her his how if in is it its let my no now of on
or our she since so solve some suppose that the their then there these they this those to was we were what when where
which while who why will with write you your""".split()

# Kana and ideographs are written without spaces, so each character is treated as a word.
_CJK_PATTERN = re.compile("[぀-ヿ㐀-鿿]")
_CASED_PLANES_END = 0x20000


@dataclass(frozen=True)
class Template:
    """Tokens for a batch of texts in one view. Text `i` spans `bounds[i]` to `bounds[i + 1]`.

    `tokens` replaces each slot with its type, while `values` holds the hash of the original content. Adjacent
    words of the same slot type, such as "Mary Ann" or "twenty five", are merged into a single slot.
    """

    view: int
    tokens: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables: case-folded form (zero for non-word characters), uppercase and lowercase flags."""
    symbols = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_upper, is_lower = np.zeros((2, len(symbols)), bool)
    characters = list(map(chr, range(_CASED_PLANES_END)))
    symbols[:_CASED_PLANES_END] = [
        ord(c.casefold()[0]) * (unicodedata.category(c)[0] in "LMN") for c in characters
    ]
    is_upper[:_CASED_PLANES_END] = list(map(str.isupper, characters))
    is_lower[:_CASED_PLANES_END] = list(map(str.islower, characters))
    return symbols, is_upper, is_lower


def _normalise_text(text: str) -> str:
    if text.isascii():
        return text
    return _CJK_PATTERN.sub(
        r" \g<0> ", unicodedata.normalize("NFKC", text).replace("ß", "ss")
    )


def _tokenize(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    """Split texts into case-folded alphanumeric tokens. A period or comma between digits is part of the number."""
    code_points, text_offsets = to_code_points(list(map(_normalise_text, texts)))
    symbols = _build_unicode_tables()[0].take(code_points)
    is_digit = code_points - ord("0") < 10
    separator_idx = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    separator_idx = separator_idx[np.isin(code_points[separator_idx], list(b".,"))]
    symbols[separator_idx] = code_points[separator_idx]
    return Words.of_symbols(symbols, text_offsets), code_points


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    kind_by_word = (
        dict.fromkeys(FUNCTION_WORDS, _FUNCTION_WORD)
        | dict.fromkeys(NUMBER_WORDS, NUMBER)
        | dict.fromkeys(UNIT_SYMBOLS, _UNIT_SYMBOL)
        | dict.fromkeys([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)], UNIT)
    )
    hashes = _tokenize(list(kind_by_word))[0].hashes
    order = np.argsort(hashes)
    return hashes[order], np.array(list(kind_by_word.values()), np.int8)[order]


def _classify_slots(words: Words, code_points: np.ndarray) -> np.ndarray:
    _, is_upper, is_lower = _build_unicode_tables()
    first_chars = code_points[words.begin]
    kinds = arrays.look_up(words.hashes, *_build_lexicon())
    kinds[first_chars - ord("0") < 10] = NUMBER
    kinds[
        (kinds == LITERAL)
        & is_upper[first_chars]
        & is_lower[code_points[words.begin + 1]]
    ] = NAME
    after_number = np.append(False, kinds == NUMBER)
    after_number[words.bounds] = False
    kinds[(kinds == _UNIT_SYMBOL) & after_number[:-1]] = UNIT
    kinds[kinds > NAME] = LITERAL
    return kinds


def extract_templates(texts: Sequence[str]) -> Iterator[Template]:
    """Yield one `Template` of the texts for each view in `VIEWS`."""
    words, code_points = _tokenize(texts)
    slot_types = _classify_slots(words, code_points)
    for view in VIEWS:
        kinds = slot_types * (slot_types <= view)
        is_token_start = np.append((kinds == LITERAL) | arrays.run_starts(kinds), True)
        is_token_start[words.bounds] = True
        token_bounds = np.flatnonzero(is_token_start)
        kinds = kinds[token_bounds[:-1]]
        values = words.hashes[token_bounds[:-1]]
        multiword_idx = np.flatnonzero(np.diff(token_bounds) > 1)
        values[multiword_idx] = arrays.range_hashes(
            words.hashes, token_bounds[multiword_idx], token_bounds[multiword_idx + 1]
        )
        tokens = np.where(kinds == LITERAL, values, kinds)
        yield Template(
            view, tokens, kinds, values, np.searchsorted(token_bounds, words.bounds)
        )
