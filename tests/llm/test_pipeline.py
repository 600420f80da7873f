import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from textscreen.operators.lookups import create_local_dataframe
from textscreen.sources.tables import table_path

BENCHMARK_ITEM = generate_text(999, 40)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    items.write.parquet(table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, data_dir, piece_model):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)}
    bad_texts_by_stage = {
        "quality_rules": {
            100: generate_text(100, 200).upper(),
            101: "too short",
            102: None,
        },
        "line_dedup": {110 + n: clean_texts[2] for n in range(5)},
        "near_duplicates": {
            120: clean_texts[0],
            121: replace_random_words(clean_texts[1], 1, 3),
        },
        "decontamination": {
            130: f"{generate_text(130, 100)} {BENCHMARK_ITEM} {generate_text(131, 100)}"
        },
    }
    texts = {
        doc_id: f"Home and contact\n{text}" for doc_id, text in clean_texts.items()
    }
    texts |= {
        doc_id: text
        for bad_texts in bad_texts_by_stage.values()
        for doc_id, text in bad_texts.items()
    }
    docs = make_documents(
        spark,
        [(doc_id, text, "en", f"site{doc_id % 10}") for doc_id, text in texts.items()],
    )
    docs.write.parquet(table_path(data_dir, "documents"))

    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    remaining_ids = set(texts)
    for name, bad_texts in bad_texts_by_stage.items():
        remaining_ids -= set(bad_texts)
        stage_output = spark.read.parquet(table_path(f"{data_dir}/out", name))
        assert stage_output.dtypes == docs.dtypes
        assert_rows(
            stage_output.selectExpr("doc_id", "n_chars = length(text)"),
            [(doc_id, True) for doc_id in remaining_ids],
        )
    encode = piece_model.processor.encode
    assert_rows(
        result.select("doc_id", "ids"),
        [(doc_id, encode(text)) for doc_id, text in clean_texts.items()],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [(doc_id, text, None, None) for doc_id, text in make_edge_case_rows()]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = stage(spark, docs, data_dir)
    expected_count = {"quality_rules": 1, "near_duplicates": len(rows) - 2}.get(
        name, len(rows)
    )
    assert len(result.collect()) == expected_count
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
