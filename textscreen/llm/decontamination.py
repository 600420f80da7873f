"""Detect training documents that are contaminated with benchmark items.

Each passage of each document is used as a BM25 query against an index of the items. Retrieved items
are then verified by measuring their question and answer overlap with the text around the passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, flatten, size, sort_array, struct

from textscreen.llm.batches import map_texts, ragged_indices
from textscreen.llm.bm25 import ROUNDING_TOLERANCE, Bm25Index
from textscreen.llm.wide_rows import search_model_shards
from textscreen.llm.words import Words, hash_ngrams
from textscreen.operators.lookups import collect_in_chunks
from textscreen.sources.storage import materialize

# Bytes of benchmark items per index shard. The index itself is about ten times larger.
INDEX_BYTES = 8 << 20
# Single-text items are treated as completion tasks, with this fraction of the words as the answer.
ANSWER_SHARE = 0.25

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, score: double, question_overlap: double, "
    "answer_overlap: double>>"
)
_METRICS = ("score", "question_overlap", "answer_overlap")
_ARROW_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_METRICS, pa.float64()))
)


@dataclass(frozen=True)
class LeakRules:
    """Retrieval settings and thresholds for leak detection.

    Words are case-insensitive alphanumeric sequences, and terms are n-grams of ``term_words``
    words. Items are indexed in chunks of ``part_words`` words and texts are queried in passages of
    ``passage_words``. Both use 50% overlap, so any span of half a chunk is fully contained in some
    chunk, and any chunk in some passage. A passage retrieves a chunk if its BM25 score is at least
    ``min_score`` times the chunk's score against itself.

    Overlap is the fraction of words covered by an n-gram of ``overlap_words`` words that also
    occurs in the document. A retrieved item counts as leaked if

    - both the question and the answer reach ``min_overlap``, or
    - a question of at least ``min_words`` words reaches ``min_lone_overlap`` on its own, or
    - the document contains ``min_run`` consecutive words of the item.

    Items with fewer than ``min_words`` words in total are ignored because they match by chance.
    """

    term_words: int = 3
    part_words: int = 32
    passage_words: int = 128
    min_score: float = 0.3
    overlap_words: int = 3
    min_overlap: float = 0.5
    min_lone_overlap: float = 0.7
    min_run: int = 13
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.term_words
            <= self.min_words
            < self.part_words
            <= self.passage_words // 2
        ):
            raise ValueError(
                f"Terms must fit into items, and parts into half a passage: {self}"
            )
        if not 0 < self.min_score <= 1:
            raise ValueError(f"Scores are above 0 and at most 1: {self}")


class LeakFinder:
    """Indexes a set of benchmark items and searches texts for them."""

    def __init__(self, items: pa.Table, rules: LeakRules) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._items = _tokenize_items(items)
        chunks, self._item_of_part = [], []
        for item_idx, (question, answer) in enumerate(self._items):
            for chunk in _chunk_item(question, answer, rules):
                chunks.append(hash_ngrams(chunk, rules.term_words))
                self._item_of_part.append(item_idx)
        self._index = Bm25Index(chunks)

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the leaked items for each text, with the metrics of each item's best match."""
        words = Words.alphanumeric(texts)
        leaks = [{} for _ in range(len(texts))]
        for text_idx, start, terms in self._queries(words):
            for chunk_idx, score in self._index.search(terms, self._rules.min_score):
                item_idx = self._item_of_part[chunk_idx]
                if overlaps := self._verify(item_idx, words.of_text(text_idx), start):
                    metrics = (*overlaps, round(score, 9))
                    leaks[text_idx][item_idx] = max(
                        metrics, leaks[text_idx].get(item_idx, metrics)
                    )
        return pa.array(
            [
                [
                    (self._item_ids[i], score, *overlaps)
                    for i, (*overlaps, score) in matches.items()
                ]
                for matches in leaks
            ],
            _ARROW_LEAKS_TYPE,
        )

    def _queries(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, indexed terms) for passages where WAND can find a pivot.

        This first search step is vectorized over all passages and prunes most of them.
        """
        rules = self._rules
        stride = self._rules.passage_words // 2
        _, positions, terms = words.find_grams(self._index.terms, rules.term_words)
        text_idx, passage_idx = ragged_indices(
            np.maximum(-(-np.diff(words.bounds) // stride) - 1, 1)
        )
        starts = words.bounds[text_idx] + passage_idx * stride
        ends = np.minimum(starts + rules.passage_words, words.bounds[text_idx + 1])
        lo = positions.searchsorted(starts)
        hi = positions.searchsorted(ends - rules.term_words + 1)
        cum_max_scores = np.cumsum(
            np.append(0, self._index.list_maxima[terms] + ROUNDING_TOLERANCE)
        )
        for i in np.flatnonzero(
            cum_max_scores[hi] - cum_max_scores[lo] >= rules.min_score
        ):
            yield text_idx[i], passage_idx[i] * stride, terms[lo[i] : hi[i]].tolist()

    def _verify(self, item_idx: int, text: np.ndarray, start: int) -> tuple | None:
        """Return an item's question and answer overlap around a passage, or None if not a leak."""
        rules, (question, answer) = self._rules, self._items[item_idx]
        margin = len(question) + len(answer) + rules.passage_words // 2
        context = text[max(start - margin, 0) : start + rules.passage_words + margin]
        overlaps = [
            _overlap(part, context, rules.overlap_words) for part in (question, answer)
        ]
        both_match = all(
            ratio >= rules.min_overlap for ratio in overlaps if ratio is not None
        )
        question_matches = (
            len(question) >= rules.min_words and overlaps[0] >= rules.min_lone_overlap
        )
        ngrams = (
            hash_ngrams(words, rules.min_run)
            for words in (np.append(question, answer), context)
        )
        return (
            tuple(overlaps)
            if both_match or question_matches or np.isin(*ngrams).any()
            else None
        )


def _chunk_item(
    question: np.ndarray, answer: np.ndarray, rules: LeakRules
) -> list[np.ndarray]:
    """Split an item into overlapping chunks, adding a short question as a separate chunk."""
    words = np.append(question, answer)
    stride = rules.part_words // 2
    chunks = [
        words[i : i + rules.part_words]
        for i in range(0, max(len(words) - stride, 1), stride)
    ]
    if len(answer) and len(question) < rules.part_words:
        chunks.append(question)
    return [chunk for chunk in chunks if len(chunk) >= rules.min_words]


def _tokenize_items(items: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    def tokenize(column: str) -> list[np.ndarray]:
        words = Words.alphanumeric(
            pa.array(items[column].fill_null("").to_pylist(), pa.string())
        )
        return [words.of_text(i) for i in range(len(items))]

    if "question" in items.column_names:
        return list(zip(tokenize("question"), tokenize("answer")))
    splits = (
        (words, len(words) - int(len(words) * ANSWER_SHARE))
        for words in tokenize("text")
    )
    return [(words[:split_idx], words[split_idx:]) for words, split_idx in splits]


def _overlap(part: np.ndarray, text: np.ndarray, n: int) -> float | None:
    if not len(part):
        return None
    n = min(n, len(part))
    is_match = np.isin(hash_ngrams(part, n), hash_ngrams(text, n))
    return float(np.mean(np.convolve(is_match, np.ones(n)) > 0))


def _with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules, index_bytes: int
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct alongside its ``leaks``."""
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    items = items.select(
        col("item_id").cast("bigint").alias("item_id"), *text_cols
    ).distinct()
    rows = docs.select(struct("*").alias("row"))
    text = col("row.text")
    searches = (
        map_texts(text, LeakFinder(shard, rules).find, _LEAKS_SCHEMA)
        for shard in collect_in_chunks(materialize(items), text_cols, index_bytes)
    )
    results = search_model_shards(
        rows, text, searches, lambda leaks: size(leaks) > 0, flatten
    )
    return results.withColumnRenamed("found", "leaks")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (sorted by ``item_id``) per ``docs`` row.

    ``items`` needs an integer ``item_id`` and either ``question`` and ``answer`` or a single
    ``text``, whose last quarter is used as the answer. Each leak has the ``item_id``, retrieval
    ``score``, ``question_overlap`` and ``answer_overlap``. An overlap is null if that field has no
    words.

    Null and empty texts have no leaks, and long texts are not truncated. Null item fields are
    treated as empty, duplicate items count once, and different items with identical text are all
    reported. If ``items`` is empty, nothing is contaminated. Rows are searched independently, so
    null ids and duplicate rows are preserved. Other columns are ignored, and an empty ``docs``
    gives an empty result.

    With a single index, documents are not shuffled. Items beyond ``index_bytes`` go into additional
    index shards, each with its own term statistics and scan, and their leaks are joined back to the
    documents.
    """
    results = _with_leaks(docs.select("doc_id", "text"), items, rules, index_bytes)
    contaminated = (size("leaks") > 0).alias("contaminated")
    return results.select(
        "row.doc_id", contaminated, sort_array("leaks").alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, items, rules, index_bytes)
        .filter(size("leaks") == 0)
        .select("row.*")
    )
