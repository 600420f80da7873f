import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows
from textscreen.llm.license_templates import TEMPLATES, Template
from textscreen.llm.licenses import (
    LicenseScanner,
    ScanRules,
    align,
    scan_licenses,
    winnow,
)
from textscreen.llm.queries import license_matches

MIT = " ".join(TEMPLATES[0].text.split())
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}

sequences = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def scan(*texts, templates=TEMPLATES):
    return LicenseScanner(templates, ScanRules()).scan(pa.array(texts)).to_pylist()


def names(*texts, **options):
    return [
        [match["license"] for match in matches] for matches in scan(*texts, **options)
    ]


@given(sequences, st.integers(1, 5))
def test_winnow_selects_rightmost_minimum_of_each_window(hashes, window_size):
    starts = range(max(len(hashes) - window_size + 1, 1))
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    expected = {min(indices, key=lambda i: (hashes[i], -i)) for indices in windows}
    assert winnow(np.array(hashes), window_size).tolist() == sorted(expected)


@given(sequences, sequences, st.integers(-14, 5), st.integers(0, 28))
def test_alignment_matches_naive_banded_smith_waterman(
    template, text, band_start, band_width
):
    scores = {}
    for i, word in enumerate(template):
        for j in range(
            max(i + band_start, 0), min(i + band_start + band_width + 1, len(text))
        ):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if word == text[j] else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    alignment = align(
        np.array(template), np.array(text), band_start, band_start + band_width
    )
    assert alignment.score == max(scores.values(), default=0)
    assert alignment.score / 2 <= alignment.n_equal <= alignment.end - alignment.first


def test_distinguishes_similar_license_templates():
    texts = [
        f"{generate_text(seed, 40)}\n{text}\n{generate_text(seed, 9)}"
        for seed, (_, text) in enumerate(TEMPLATES)
    ]
    assert names(*texts) == [[name] for name, _ in TEMPLATES]


def test_spans_use_code_point_offsets_and_ignore_comment_markers():
    commented_license = MIT.rstrip(".").replace(", ", ",\n * ").replace('"', "”")
    text = f"é😀—語 {commented_license}. All rights reserved"
    _, (first, second) = scan("ßß", text)
    assert (text[first["start"] : first["end"]], first["coverage"]) == (
        commented_license,
        1,
    )
    assert text[second["start"] : second["end"]] == "All rights reserved"


def test_coverage_decreases_with_substitutions_and_deletions_but_not_insertions():
    words = [f"w{n}" for n in range(100)]
    texts = [
        replace_random_words(" ".join(words), 1, 10),
        " ".join(words[:40] + words[55:]),
        " ".join(words[:50] + ["added"] * 20 + words[50:]),
        " ".join(words[:80]),
        " ".join(words[:79]),
        " ".join(reversed(words)),
    ]
    results = scan(*texts, templates=[Template("made-up", " ".join(words))])
    coverages = [[match["coverage"] for match in matches] for matches in results]
    assert coverages == [[0.9], [0.85], [1], [0.8], [], []]


def test_notices_repeated_matches_and_tie_breaking():
    assert names("under the BSD License", "Apache License, Version 1.0") == [[], []]
    assert names(f"{MIT} {MIT}", "under the MIT License " * 3) == [
        ["MIT"] * 2,
        ["MIT"] * 3,
    ]
    assert names(MIT, templates=[Template("b", MIT), Template("a", MIT)]) == [["a"]]
    assert names(MIT, templates=[]) == [[]]
    with pytest.raises(ValueError, match="too few words"):
        scan(MIT, templates=[Template("MIT", "MIT")])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows(f"{generate_text(1, 50_000)} {MIT}")
    actual = scan_licenses(with_conflicting_columns(make_documents(spark, rows))).drop(
        "matches"
    )
    assert_rows(
        actual, [(doc_id, ["MIT"] * (MIT in (text or ""))) for doc_id, text in rows]
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_detects_all_notices_in_corpus(spark, small_dir):
    actual = dict(license_matches(spark, small_dir).drop("matches").collect())
    expected = {
        row["doc_id"]: [
            name for notice, name in NOTICES.items() if notice in row["text"]
        ]
        for row in read_table_rows(small_dir, "documents")
    }
    assert any(expected.values()) and actual == expected
