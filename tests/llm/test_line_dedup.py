import pytest

from tests.llm.corpus import (
    assert_equals_sql,
    make_documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from textscreen.llm.line_dedup import LineDedup
from textscreen.llm.queries import BOILERPLATE_REMOVAL_SQL, boilerplate_removal
from textscreen.operators import lookups


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_only_lines_meeting_min_sites(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    unique_text = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (1, "a", "menu\nfirst\n\nmenu\ntwo sites\n", "first\n\ntwo sites\n", 6, 2),
        (1, "b", " menu\r\n\nMenu\ntwo sites", "\nMenu\ntwo sites", 4, 1),
        (None, None, "menu\n ", " ", 2, 1),
        (2, "a", "menu", "", 1, 1),
        (3, "c", None, None, 0, 0),
        (4, "c", "", "", 1, 0),
        (5, "a", unique_text.replace("\n", "\nmenu\n"), unique_text, 39_999, 19_999),
        *[(6, "a", "one site\nmenu", "one site", 2, 1)] * 20,
    ]
    docs = make_documents(
        spark, [(doc_id, text, "en", site) for doc_id, site, text, *_ in cases]
    )
    docs = with_conflicting_columns(docs)
    dedup = LineDedup(min_sites=3)
    assert_rows(dedup.report(docs), [(case[0], *case[3:]) for case in cases])
    cleaned = dedup.remove(docs)
    assert cleaned.columns == docs.columns
    assert_rows(
        cleaned.select("doc_id", "text", "cut"),
        [
            (doc_id, text, "extra")
            for doc_id, _, _, text, *_ in cases
            if doc_id not in (None, 2)
        ],
    )


def test_keeps_only_first_copy_of_syndicated_text(spark):
    unique_text = generate_text(0, 30)
    article = f"{generate_text(1, 30)}\n{generate_text(2, 30)}"
    cases = [
        (1, "a", f"menu\n{unique_text}", unique_text),
        *[(2, "a", f"menu\n{article}", article)] * 2,
        (3, "b", f"{article}\nmenu\na comment", "a comment"),
        (None, "c", f"menu\n{article}", ""),
        # Exactly half of the bytes does not qualify as an original, even if the row is duplicated.
        *[(4, "a", "half\nown", "own")] * 2,
        (5, "b", "half", ""),
        (6, "c", "half", ""),
    ]
    docs = make_documents(
        spark, [(doc_id, text, "en", site) for doc_id, site, text, _ in cases]
    )
    report = LineDedup(min_sites=3).report(docs)
    assert_rows(
        report.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, _, expected_text in cases],
    )
    without_originals = LineDedup(min_sites=3, original_share=1).remove(docs)
    assert_rows(without_originals.select("doc_id"), [(1,), (3,), (4,), (4,)])


def test_exact_counts_correct_low_precision_sketch_errors(spark):
    site_counts = [*range(90, 111), 10, 900]
    rows = [
        (n, f"on {n}", "en", f"site {n}-{site}")
        for n in site_counts
        for site in range(n)
    ]
    docs = make_documents(spark, rows)
    expected = [n for n in site_counts if n >= 100]
    actual = (
        LineDedup(min_sites=100, sketch_bits=6)
        .boilerplate(docs)
        .orderBy("n_lines")
        .collect()
    )
    assert [row.n_lines for row in actual] == expected
    assert [row.n_sites for row in actual if row.exact] == expected[:-1]
    sketch_only = LineDedup(min_sites=100, sketch_bits=6, margin=0).boilerplate(docs)
    assert sorted(row.n_lines for row in sketch_only.collect()) != expected


def test_single_site_and_empty_inputs_are_unchanged(spark):
    docs = make_documents(spark, make_edge_case_rows())
    assert_rows(LineDedup().remove(docs), docs.collect())
    assert LineDedup().report(docs.limit(0)).isEmpty()


def test_boilerplate_removal_matches_sql_without_python_udfs(spark, small_dir):
    cleaned = boilerplate_removal(spark, small_dir)
    assert "Python" not in physical_plan(cleaned)
    assert_equals_sql(cleaned, BOILERPLATE_REMOVAL_SQL, small_dir, "documents")
