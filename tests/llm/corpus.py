"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import assert_rows, collect_sorted_rows
from textscreen.operators.lookups import create_local_dataframe
from textscreen.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FUNCTION_WORDS = {
    "en": "the of and to in a is".split(),
    "de": "der die und zu das von".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "no\xa0break\u2003wide\x1cfile\x85next\u2028line",
    "É é e\u0301 \u0301 İstanbul ΟΔΟΣ ß",
    "日本語の文 😀 𝔘𝔫𝔦 \U0010ffff",
    "nul\x00inside <s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>",
    "it's 12,345.6 #*$%&|<>\r\nsame\nsame\n\n\nsame\r\n",
    " " * 70 + "x" * 70,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count kept leaks matches n_tokens cut label content language profile a.b".split()

texts = st.one_of(
    st.text(max_size=60), st.text(" \n\rabehnt.,1é語😀𝔘\u0301\xa0'", max_size=80)
)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate random text in which about a third of the words are function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(FUNCTION_WORDS[language])
        return "".join(rng.choices("aeioubdklmnprst", k=rng.randint(4, 8)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words in ``text`` with words unique to the seed and position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = [
        (*row, "en", "site")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return create_local_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return edge-case and very long texts, then a null id, a duplicate row and a duplicate id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 60_000), "ab" * 20_000, *extra_texts]
        )
    )
    return [*rows, (None, "no id at all"), rows[4], (3, "another text")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_tokenizer_bytes(filename: str) -> bytes:
    """Read a public tokenizer file from ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], filename).read_bytes()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_equals_sql(
    actual: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    """Assert that ``actual`` has the columns and rows DuckDB returns for ``sql`` over one table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
        expected = pa.table(connection.sql(sql))
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))
