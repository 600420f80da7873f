"""Five-stage pipeline that converts crawled documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of column names. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from textscreen.llm.decontamination import drop_contaminated
from textscreen.llm.jaccard_join import JaccardJoin
from textscreen.llm.line_dedup import LineDedup
from textscreen.llm.piece_codec import encode_documents
from textscreen.llm.piece_model import PieceModel
from textscreen.llm.quality import fit_references, filter_by_quality
from textscreen.llm.queries import PIECE_MODEL, tokenizer_path
from textscreen.sources.storage import new_scratch_path, spread, write_table
from textscreen.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language.

    Null and empty texts are dropped. Documents with a null language are scored against the closest
    language. Nulls in other columns have no effect, and duplicate rows are all kept or all dropped.
    """
    docs = spread(docs)
    return filter_by_quality(docs, fit_references(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and recompute ``n_chars``.

    Documents containing only boilerplate are dropped, but the first copy of a syndicated text is
    preserved. Null and empty texts, null ids and duplicate rows are kept, and a null source counts
    as one source.
    """
    return LineDedup().remove(docs).withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Rows that share an id are deduplicated to one row. Rows with a null id or no words are all kept.
    """
    return JaccardJoin(spread(docs)).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Nulls in other columns have no effect, and duplicate rows are
    all kept or all dropped.
    """
    return drop_contaminated(
        spread(docs), spark.read.parquet(table_path(sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and a ``round_trip`` check per row.

    Null and empty texts produce no tokens. Null document ids and duplicate rows are kept.
    """
    return encode_documents(
        spread(docs), PieceModel.read(spark, tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``out_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back by the next stage, so losing an executor requires
    recomputing at most part of one stage.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(out_dir, name))
    return docs
