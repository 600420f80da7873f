"""Queries that run each corpus operator on a full table in a data directory with default settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from textscreen.llm.decontamination import find_leaks
from textscreen.llm.jaccard_join import JaccardJoin
from textscreen.llm.json_tokenizer import JsonTokenizer
from textscreen.llm.licenses import scan_licenses
from textscreen.llm.line_dedup import LineDedup
from textscreen.llm.piece_codec import encode_documents
from textscreen.llm.piece_model import PieceModel
from textscreen.llm.quality import assess_quality
from textscreen.llm.token_counts import count_tokens
from textscreen.llm.token_store import TokenStore
from textscreen.llm.url_filter import RULES_SCHEMA, classify_urls
from textscreen.llm.warc import write_archives
from textscreen.llm.warc_salvage import read_archives
from textscreen.operators.lookups import create_local_dataframe
from textscreen.sources.storage import new_scratch_path, spread
from textscreen.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory``, defaulting to the local ``TOKENIZER_DIR``."""
    return f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL according to ``URL_RULES``; unmatched URLs are allowed."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, create_local_dataframe(spark, URL_RULES, RULES_SCHEMA)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rule_host) DESC, length(rule_path) DESC) = 1
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality against references fitted on the whole corpus."""
    return assess_quality(spread(_read(spark, data_dir, "documents")))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back with the fault-tolerant reader.

    A corrupt byte range appears as a row with only ``damage`` populated.
    """
    pages = spread(_read(spark, data_dir, "pages"))
    records = read_archives(
        write_archives(pages, new_scratch_path(spark, "warc")), payloads=False
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "damage",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(spread(_read(spark, data_dir, "documents"))).components()


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the SentencePiece model and check that it round-trips."""
    model = PieceModel.read(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_documents(spread(_read(spark, data_dir, "documents")), model)


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to a store, then read back each document's offset, length and checksum."""
    tokenizer = JsonTokenizer.read(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    docs = _read(spark, data_dir, "documents")
    store = TokenStore.write(docs, new_scratch_path(spark, "tokens"), tokenizer, END_ID)
    return store.read(packed=True).withColumn("ids_crc32", crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with ``benchmark`` items and include the match details."""
    docs = spread(_read(spark, data_dir, "documents"))
    return find_leaks(docs, _read(spark, data_dir, "benchmark"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document quotes or names, with coverage and spans."""
    return scan_licenses(spread(_read(spark, data_dir, "documents")))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, except from their original document."""
    return LineDedup().report(_read(spark, data_dir, "documents"))


BOILERPLATE_REMOVAL_SQL = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, strlen(text) AS text_bytes,
            unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
),
boilerplate AS (
    SELECT content, min(doc_id) AS first_id FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT [source]) >= {LineDedup.min_sites}
),
marked AS (
    SELECT *, first_id IS NOT NULL AND NOT (
        doc_id = first_id
        AND sum(strlen(line)) FILTER (doc_id = first_id) OVER (PARTITION BY doc_id)
            > {LineDedup.original_share} * text_bytes) AS removed
    FROM lines LEFT JOIN boilerplate USING (content)
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text
    FROM marked GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4,096-token context window."""
    model = PieceModel.read(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(spread(_read(spark, data_dir, "documents")), model)
