"""A small synthetic test corpus with deliberately malformed and edge-case texts."""

import random
import string

import numpy as np

STOP_WORDS = ("a", "and", "of", "the", "be")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "NA",
    "120 3.5",
    "?!...",
    "The of and",
    "Café XQ-19, B12 x_1!",
    "Straße Œuvre ÆØĐŁ ǽ",
    "Cafe\u0301 \u0301 x",
    "\U0001d6fc1 1\U0001d6fc ٣٤ ²3 １２",
    "ΟΔΟΣ İstanbul “curly” it’s ≠",
    "no\xa0break\u2009thin\x1cunit\x85next\u200bzero",
    ' a,"b""c"\\ \r\nd\re\n',
    "\\",
    '"',
    "nul\x00inside, \x00",
    "検定 群 вельмой 🧪",
    "beings being studies studied study",
    "w" * 100 + " " + "w" * 101,
    "long texts are read whole " * 400 + "finale",
]

_WORDS = (
    "trial dose cohort risk bias scan assay lesion tumour marker serum graft".split()
)
_rng = random.Random(5)
_PLAIN_TEXTS = [" ".join(_rng.choices(_WORDS, k=_rng.randint(1, 9))) for _ in range(30)]
_TEXTS = EDGE_CASE_TEXTS + _PLAIN_TEXTS + ["The same text again"] * 25

TRAIN = [
    (3 * index, title, abstract, int(index % 9 == 0))
    for index, (title, abstract) in enumerate(zip(_TEXTS, _TEXTS[1:] + [None]))
]
# IDs overlap across splits and include the minimum and maximum int64 values.
TEST = [
    (0, None, None),
    (-(2**63), *TRAIN[7][1:3]),
    (2**63 - 1, "unseen words only", "unseen trial dose dose"),
]
CORPUS = [("train", *row) for row in TRAIN] + [("test", *row, None) for row in TEST]

_PIECES = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "the",
    "tri",
    "##al",
    "##ial",
    "stud",
    ",",
    "!",
    "“",
]
_PIECES += [
    prefix + letter for letter in string.ascii_lowercase[:23] for prefix in ("", "##")
]
PIECES = {piece: 2**33 + 7 * index for index, piece in enumerate(_PIECES)}
_VECTORS = np.random.default_rng(5).normal(size=(len(PIECES), 12)).astype(np.float32)
WEIGHTS = dict(zip(PIECES.values(), _VECTORS.tolist()))
