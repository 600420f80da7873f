"""English stemming with the classic Porter2 algorithm, as published by M. F. Porter."""

import re
from collections.abc import Collection
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from textscreen.session import ship_package

# Stem overrides for words that the rules would get wrong.
_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
} | {word: word for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")}
# Words left unchanged after step 1a (plural suffix removal).
_STEP_1A_INVARIANTS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
# Suffix-to-replacement mappings for steps 2, 3 and 4.
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that are replaced only when preceded by one of these letters.
_REQUIRED_PRECEDING_LETTERS = {
    "ogi": ("l",),
    "li": tuple("cdeghkmnrt"),
    "ion": ("s", "t"),
}
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

# During stemming, an uppercase Y marks a y that acts as a consonant.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_REGION_START = re.compile(r"^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|\Z")
_SHORT_SYLLABLE = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])\Z")
_VERB_ENDING = re.compile(r"(eed|ed|ing)(?:ly)?\Z")


def _strip_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_ending(word: str, r1: int) -> str:
    suffix_match = _VERB_ENDING.search(word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    is_short = len(base) <= r1 and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(
    word: str, replacements: dict[str, str], region_start: int, r2: int
) -> str:
    """Replace the longest matching suffix if it lies within the required region (R1 or R2)."""
    suffix = max(filter(word.endswith, replacements), key=len, default=None)
    if suffix is None:
        return word
    base = word.removesuffix(suffix)
    in_region = len(base) >= (r2 if suffix == "ative" else region_start)
    has_required_letter = base.endswith(_REQUIRED_PRECEDING_LETTERS.get(suffix, ""))
    return base + replacements[suffix] if in_region and has_required_letter else word


def _strip_last_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if len(base) >= r2 and word.endswith(("e", "ll")):
        return base
    if len(base) >= r1 and word.endswith("e") and not _SHORT_SYLLABLE.search(base):
        return base
    return word


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """Return the stem of a lowercase word that contains no ASCII punctuation."""
    if word in _EXCEPTIONS or len(word) <= 2:
        return _EXCEPTIONS.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word)
    r1 = _REGION_START.search(word).end()
    r2 = _REGION_START.search(word, r1).end()
    word = _strip_plural(word)
    if word in _STEP_1A_INVARIANTS:
        return word
    word = _strip_verb_ending(word, r1)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    for replacements, region_start in (
        (_STEP_2_SUFFIXES, r1),
        (_STEP_3_SUFFIXES, r1),
        (_STEP_4_SUFFIXES, r2),
    ):
        word = _replace_suffix(word, replacements, region_start, r2)
    return _strip_last_letter(word, r1, r2).replace("Y", "y")


def stem_batch(texts: pa.Array, stop_words: Collection[str]) -> pa.Array:
    """Remove stop words from a batch of texts and stem the remaining words.

    Arrow splits on ASCII whitespace and rejoins the results, so Python processes each distinct
    token only once. Other whitespace is split in Python, because Arrow's Unicode splitter reads
    past the end of the last text and can then miss a trailing space.
    """
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = tokens.values.dictionary_encode()
    stems = [
        " ".join(stem(word) for word in token.split() if word not in stop_words)
        for token in dict_encoded.dictionary.to_pylist()
    ]
    non_empty_mask = np.fromiter(map(bool, stems), bool)[dict_encoded.indices]
    offsets = np.concatenate(([0], np.cumsum(non_empty_mask)))[tokens.offsets]
    stems = pa.array(stems, texts.type).take(
        dict_encoded.indices.filter(non_empty_mask)
    )
    stem_lists = pa.ListArray.from_arrays(offsets, stems, mask=texts.is_null())
    return pc.binary_join(stem_lists, pa.scalar(" ", texts.type))


def stem_words(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Remove ``stop_words``, stem the remaining words and join them with single spaces."""
    ship_package(SparkSession.active())
    stop_word_set = frozenset(stop_words)

    def stem_texts(texts: pa.Array) -> pa.Array:
        return stem_batch(texts, stop_word_set)

    return arrow_udf(stem_texts, "string")(text)
