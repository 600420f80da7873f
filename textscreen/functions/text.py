"""Composable text cleaning steps. Each takes a text column and returns a text column."""

import unicodedata
from collections.abc import Callable, Collection
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from textscreen.functions.stemming import stem_words

Cleaner = Callable[[Column], Column]

MISSING_WORD = "missing"

_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_CHARACTER = r"\p{L}\p{N}_"
# Java regex lookbehind uses UTF-16 code units unless the pattern contains a character above U+FFFF.
# Including one makes it use code points, so a 1 after a mathematical alpha is not seen as standalone.
_ASTRAL_LETTER = "\N{MATHEMATICAL BOLD CAPITAL A}"
_STANDALONE_NUMBER = rf"\p{{Nd}}(?<![{_WORD_CHARACTER}{_ASTRAL_LETTER}]\p{{Nd}})\p{{Nd}}*+(?![{_WORD_CHARACTER}])"

_LATIN_LETTERS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_COMBINING_MARKS = range(0x0300, 0x0370)
# ASCII transliterations of Latin letters that have no canonical decomposition.
_ASCII_REPLACEMENTS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "đ": "d", "ł": "l"}


def _strip_combining_marks(character: str) -> str:
    decomposed = unicodedata.normalize("NFD", character)
    return "".join(char for char in decomposed if ord(char) not in _COMBINING_MARKS)


_BASE_LETTERS = {
    letter: _strip_combining_marks(letter)
    for letter in map(chr, chain(*_LATIN_LETTERS))
    if _strip_combining_marks(letter) != letter
}
# Arguments for translate(). The trailing combining marks have no replacement, so they are removed.
ACCENTED = "".join(_BASE_LETTERS) + "".join(map(chr, _COMBINING_MARKS))
UNACCENTED = "".join(_BASE_LETTERS.values())
_FOLDABLE = "[{}]".format(
    "".join(
        f"{chr(span[0])}-{chr(span[-1])}"
        for span in (*_LATIN_LETTERS, _COMBINING_MARKS)
    )
)


def compose(*steps: Cleaner) -> Cleaner:
    """Return a cleaner that applies ``steps`` from left to right."""

    def clean(text: Column) -> Column:
        for step in steps:
            text = step(text)
        return text

    return clean


def fill_empty(text: Column) -> Column:
    """Replace nulls with an empty string."""
    return coalesce(text, lit(""))


def fill_missing(text: Column) -> Column:
    """Replace nulls with the token ``missing`` so that missingness becomes a feature."""
    return coalesce(text.cast("string"), lit(MISSING_WORD))


def replace_numbers_with_space(text: Column) -> Column:
    """Replace each standalone digit sequence with a space, preserving tokens such as ``b12``."""
    return regexp_replace(text, _STANDALONE_NUMBER, " ")


def replace_punctuation_with_space(text: Column) -> Column:
    """Replace each sequence of ASCII punctuation with a space."""
    return regexp_replace(text, r"\p{Punct}+", " ")


def fold_accents(text: Column) -> Column:
    """Strip accents and expand ligatures in Latin letters, leaving other scripts unchanged."""
    folded = translate(text, ACCENTED, UNACCENTED)
    for letter, replacement in _ASCII_REPLACEMENTS.items():
        folded = replace(folded, lit(letter), lit(replacement))
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii & text.rlike(_FOLDABLE), folded).otherwise(text)


def collapse_spaces(text: Column) -> Column:
    """Collapse each whitespace sequence into a single space and trim both ends."""
    return trim(regexp_replace(text, rf"[{_SPACE}](?:[{_SPACE}]++|(?<! ))", " "))


def filter_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from an array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def drop_stop_words(text: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from text whose words are separated by single spaces."""
    return array_join(filter_stop_words(split(text, " "), stop_words), " ")


_normalize_text = compose(
    lower, replace_numbers_with_space, replace_punctuation_with_space, fold_accents
)
normalize = compose(fill_empty, _normalize_text, collapse_spaces)
# Minimal preprocessing applied to raw text before counting terms.
lower_only = compose(fill_missing, lower)


def build_full_cleaner(stop_words: Collection[str]) -> Cleaner:
    """Build the cleaner for all lexical features: fill nulls, normalize, drop stop words and stem."""
    return compose(
        fill_missing, _normalize_text, lambda text: stem_words(text, stop_words)
    )


def cleaning_steps(stop_words: Collection[str]) -> dict[str, Cleaner]:
    """Return the steps of ``build_full_cleaner`` by name, for inspection or composing a subset."""
    return {
        "fill": fill_missing,
        "lower_case": lower,
        "numbers": replace_numbers_with_space,
        "punctuation": replace_punctuation_with_space,
        "accents": fold_accents,
        "spaces": collapse_spaces,
        "stop_words": lambda text: drop_stop_words(text, stop_words),
        "stems": stem_words,
    }


def words(text: Column) -> Column:
    """Split text on any whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{_SPACE}]++"), 0)


def terms(text: Column) -> Column:
    """Extract tokens of two or more letters, numbers or underscores."""
    return regexp_extract_all(text, lit(f"[{_WORD_CHARACTER}]{{2,}}+"), 0)


def encoder_text(title: Column, abstract: Column) -> Column:
    """Join the raw title and abstract with a space as encoder input, treating nulls as empty."""
    return concat(fill_empty(title), lit(" "), fill_empty(abstract))
