import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    FUNCTION_WORDS,
    make_documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows
from textscreen.llm.quality import (
    LanguageReference,
    assess_quality,
    fit_references,
    filter_by_quality,
)
from textscreen.llm.queries import document_quality

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_ROWS = [
    (n, generate_text(n, 200, lang), lang, "site")
    for n, lang in enumerate(["en", "de"] * 20)
]


def expected_base_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def expected_js_distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [
        (p + q) / 2 for p, q in zip(observed_probs, reference_probs, strict=True)
    ]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_documents(spark, CLEAN_ROWS))


def test_base_metrics_for_edge_case_rows(spark, references):
    rng = random.Random(0)
    small_vocab_texts = [" ".join(rng.choices("abc", k=n)) for n in range(2, 70)]
    distinct_words = [f"w{n}" for n in range(90)]
    half_repeated = [
        " ".join(distinct_words[:n] + distinct_words[:25]) for n in (74, 75)
    ]
    rows = make_edge_case_rows(
        *small_vocab_texts,
        *half_repeated,
        "a a a a",
        "spam " * 100_000,
        "ab c d a bc d",
    )
    assessed = assess_quality(
        with_conflicting_columns(make_documents(spark, rows)), references
    )
    assert_rows(
        assessed.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *expected_base_metrics(text)) for doc_id, text in rows],
    )


def test_js_distances_require_minimum_text_length(spark):
    reference = LanguageReference(
        "en", ["a", "b"], [0.25, 0.25, 0.5], [0.6, 0.2, 0.1, 0, 0.1, 0]
    )
    rows = [(n, "a a É1, cd$ " * n) for n in (16, 17, 20)]
    word_distance = expected_js_distance([2, 0, 2], reference.word_shares)
    class_distance = expected_js_distance([4, 4, 1, 1, 1, 1], reference.class_shares)
    assessed = assess_quality(make_documents(spark, rows), [reference])
    assert_rows(
        assessed.select("doc_id", "class_distance", "word_distance"),
        [
            (16, None, None),
            (17, class_distance, None),
            (20, class_distance, word_distance),
        ],
    )


def test_rejection_reasons_and_reference_selection(spark, references):
    english = generate_text(100, 300)
    german = generate_text(101, 300, "de")
    cases = [
        (english, "en", None, "en"),
        (english[:100], "en", "too_short", "en"),
        (english + " " + english, "en", "repetitive", "en"),
        (english.upper(), "en", "characters", "en"),
        (english.replace(" ", "$$$ "), "en", "characters", "en"),
        (german, "en", "words", "en"),
        (german, None, None, "de"),
        (german, "fi", None, None),
    ]
    docs = make_documents(
        spark,
        [(doc_id, text, lang, None) for doc_id, (text, lang, *_) in enumerate(cases)],
    )
    assert_rows(
        assess_quality(docs, references).select(
            "doc_id", "kept", "reason", "reference"
        ),
        [
            (doc_id, reason is None, reason, reference_lang)
            for doc_id, (*_, reason, reference_lang) in enumerate(cases)
        ],
    )
    docs = with_conflicting_columns(docs)
    assert_rows(
        filter_by_quality(docs, references),
        docs.filter("doc_id IN (0, 6, 7)").collect(),
    )


def test_references_are_robust_to_one_third_spam(spark):
    spam = [(100 + n, "BUY NOW!!! " * 5_000, "en", "site") for n in range(10)]
    fitted = fit_references(make_documents(spark, CLEAN_ROWS + spam))
    assert {
        reference.language: set(reference.common_words) for reference in fitted
    } == {language: set(words) for language, words in FUNCTION_WORDS.items()}
    assert filter_by_quality(make_documents(spark, CLEAN_ROWS), fitted).count() == len(
        CLEAN_ROWS
    )


def test_references_are_fitted_on_input_by_default(spark):
    docs = make_documents(
        spark,
        [*CLEAN_ROWS, *make_edge_case_rows(), (None, generate_text(1, 90), None, None)],
    )
    assert_rows(
        assess_quality(docs), assess_quality(docs, fit_references(docs)).collect()
    )


def test_too_few_documents_produce_no_references(spark):
    assert (
        fit_references(make_documents(spark, []))
        == fit_references(make_documents(spark, CLEAN_ROWS[:4]))
        == []
    )
    assert assess_quality(make_documents(spark, [])).isEmpty()
    assert filter_by_quality(make_documents(spark, CLEAN_ROWS[:4]), []).count() == 4


def test_predictions_match_held_out_labels_without_python_udfs(spark, small_dir):
    assessed = document_quality(spark, small_dir)
    assert "Python" not in physical_plan(assessed)
    results_by_id = {row.doc_id: row for row in assessed.collect()}
    for document in read_table_rows(small_dir, "documents"):
        assert results_by_id[document["doc_id"]][1:7] == expected_base_metrics(
            document["text"]
        )
    labels = [
        row
        for row in read_table_rows(small_dir, "labels")
        if results_by_id[row["doc_id"]].n_words >= 50
    ]
    n_correct = sum(
        results_by_id[row["doc_id"]].kept == row["quality"] for row in labels
    )
    assert n_correct >= 0.95 * len(labels)
