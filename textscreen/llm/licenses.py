"""Detect license texts and notices, selecting candidates by winnowing and verifying by alignment.

See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from textscreen.llm.batches import map_texts
from textscreen.llm.license_templates import TEMPLATES, Template
from textscreen.llm.words import HashSet, Words, hash_ngrams

# Templates are broadcast, so their total size is capped. The limit fits thousands of licenses.
TEMPLATE_CHARACTERS = 16 << 20
# Alignment reward for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class ScanRules:
    """Fingerprinting settings and match thresholds for license detection.

    A template's fingerprints are the minimum hashes of every ``window`` consecutive n-grams of
    ``gram_words`` words. A text containing at least the ``min_fingerprints`` fraction of them is
    aligned to the template, within ``band`` words of the offset they imply. A match must cover
    ``min_coverage`` of the template's words. Notices shorter than ``notice_words`` require full
    coverage, because any word may identify the license.
    """

    gram_words: int = 3
    window: int = 4
    min_fingerprints: float = 0.1
    band: int = 32
    min_coverage: float = 0.8
    notice_words: int = 20


class Alignment(NamedTuple):
    """The score, matching word count and word span in the text of the best local alignment."""

    score: int
    n_equal: int
    first: int
    end: int


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


def align(template: np.ndarray, text: np.ndarray, low: int, high: int) -> Alignment:
    """Run banded Smith-Waterman, comparing template word ``i`` to text words ``i + low..high``."""
    width = high - low + 1
    indices = np.arange(low, high + len(template))
    segment = np.where(
        (indices >= 0) & (indices < len(text)), text.take(indices, mode="clip"), 0
    )
    match_scores = np.where(
        sliding_window_view(segment, width) == template[:, None], MATCH, -EDIT
    )
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_costs = EDIT * np.arange(width)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        partial_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] - EDIT), 0
        )
        row[:-1] = np.maximum.accumulate(partial_scores + gap_costs) - gap_costs
    row, column = divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[row, column])
    end = low + row + column
    n_equal = 0
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            n_equal += int(match_scores[row, column] == MATCH)
        elif scores[row, column] == scores[row - 1, column + 1] - EDIT:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, n_equal, low + row + column, end)


class LicenseScanner:
    """Scans texts using an inverted index from fingerprints to template positions."""

    def __init__(self, templates: Sequence[Template], rules: ScanRules) -> None:
        if sum(len(text) for _, text in templates) > TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Scan for at most {TEMPLATE_CHARACTERS:,} characters at a time"
            )
        words = Words.alphanumeric(
            pa.array([text for _, text in templates], pa.string())
        )
        self._rules = rules
        self._names = [name for name, _ in templates]
        self._templates = [words.of_text(i) for i in range(len(templates))]
        self._n_fingerprints = []
        postings = defaultdict(list)
        for template_idx, template in enumerate(self._templates):
            if len(template) < rules.gram_words:
                raise ValueError(
                    f"A template of {self._names[template_idx]} has too few words"
                )
            hashes = hash_ngrams(template, rules.gram_words)
            positions = winnow(hashes, rules.window).tolist()
            self._n_fingerprints.append(len(positions))
            for position in positions:
                postings[hashes[position]].append((template_idx, position))
        self._fingerprints = HashSet(np.array(sorted(postings), np.uint64))
        self._postings = [
            postings[fingerprint] for fingerprint in self._fingerprints.members
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the license matches for each text, sorted by position."""
        words = Words.alphanumeric(texts)
        text_indices, positions, fingerprint_ids = words.find_grams(
            self._fingerprints, self._rules.gram_words
        )
        matches = [[] for _ in range(len(texts))]
        for i in np.unique(text_indices):
            rows = slice(*text_indices.searchsorted([i, i + 1]))
            hits = zip(
                (positions[rows] - words.bounds[i]).tolist(),
                fingerprint_ids[rows].tolist(),
            )
            for start, end, name, coverage in self._matches(words.of_text(i), hits):
                matches[i].append(
                    (name, coverage, *words.character_span(i, start, end))
                )
        return pa.array(matches, _ARROW_MATCHES_TYPE)

    def _matches(
        self, text: np.ndarray, hits: Iterator[tuple[int, int]]
    ) -> list[tuple]:
        """Select non-overlapping matches by highest score, then coverage, then smallest name."""
        rules, matches = self._rules, []
        for template_idx, low, high in self._candidates(hits):
            template = self._templates[template_idx]
            score, n_equal, start, end = align(template, text, low, high)
            coverage = n_equal / len(template)
            if coverage >= (
                1 if len(template) < rules.notice_words else rules.min_coverage
            ):
                matches.append(
                    (-score, -coverage, self._names[template_idx], start, end)
                )
        selected = []
        for _, negated_coverage, name, start, end in sorted(matches):
            insert_idx = bisect(selected, (end,))
            if insert_idx == 0 or selected[insert_idx - 1][1] <= start:
                insort(selected, (start, end, name, -negated_coverage))
        return selected

    def _candidates(
        self, hits: Iterator[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidate template indices, each with a band of possible start offsets."""
        offsets = defaultdict(set)
        hit_positions = defaultdict(set)
        for text_pos, fingerprint_id in hits:
            for template_idx, template_pos in self._postings[fingerprint_id]:
                offsets[template_idx].add(text_pos - template_pos)
                hit_positions[template_idx].add(template_pos)
        for template_idx, template_offsets in offsets.items():
            if (
                len(hit_positions[template_idx])
                >= self._rules.min_fingerprints * self._n_fingerprints[template_idx]
            ):
                # Keep the band narrower than the template so it can't span two occurrences.
                band = min(self._rules.band, len(self._templates[template_idx]) // 4)
                sorted_offsets = sorted(template_offsets)
                start = 0
                while start < len(sorted_offsets):
                    end = bisect(sorted_offsets, sorted_offsets[start] + band)
                    yield template_idx, sorted_offsets[start] - band, sorted_offsets[
                        end - 1
                    ] + band
                    start = end


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Return ``doc_id``, sorted distinct ``licenses`` and all ``matches`` for each row of ``docs``.

    Each match has the ``license``, its ``coverage`` (the fraction of template words found in
    order), and ``start`` and ``end`` as zero-based code point offsets, with ``end`` exclusive.
    Words are case-insensitive alphanumeric sequences, so comment markers and line breaks are
    ignored. When matches overlap, the best alignment is kept, with ties broken by smallest license
    name.

    Null and empty texts have no matches, and long texts are not truncated. Rows are scanned
    independently without a shuffle, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input gives an empty result.
    """
    matches = map_texts(
        "text", LicenseScanner(templates, rules).scan, _MATCHES_SCHEMA
    ).alias("matches")
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return docs.select("doc_id", matches).select("doc_id", licenses, "matches")
