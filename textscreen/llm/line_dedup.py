"""Remove boilerplate lines, i.e. lines that appear on many distinct sites.

Uses only built-in Spark expressions. Lines are shuffled as 64-bit hashes, never as text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from textscreen.functions.vectors import array_sum
from textscreen.llm.expressions import has_word, let
from textscreen.llm.wide_rows import join_wide
from textscreen.llm.words import WHITESPACE
from textscreen.operators.lookups import join_skewed
from textscreen.sources.storage import materialize

_ROW_KEY = ["id_hash", "text_hash"]


def line_hash(line: Column | str) -> Column:
    """Return the hash of a line after trimming leading and trailing whitespace."""
    return xxhash64(btrim(line, lit(WHITESPACE)))


def _row_key() -> list[Column]:
    """Build a join key that tolerates null or duplicate ids; equal keys imply equal text."""
    return [
        xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _ROW_KEY)
    ]


@dataclass(frozen=True)
class LineDedup:
    """Removes boilerplate lines that occur on at least ``min_sites`` distinct values of ``site``.

    Distinct sites per line hash are estimated with a HyperLogLog sketch of ``2 ** sketch_bits``
    registers. Sketches are partially aggregated in each task and then merged, so even a line in a
    third of all documents shuffles only one row per task. Estimates within ``margin`` standard
    errors of the threshold are replaced by exact counts.

    The lines of a syndicated article also appear on many sites, and removing every copy would lose
    the article. A row is therefore treated as the original, and keeps the boilerplate lines for
    which it has the smallest id, if those lines exceed ``original_share`` of its bytes. A row with
    a null id is never an original, and ``original_share=1`` disables this exemption.

    Lines are delimited by line feeds. Blank lines are never boilerplate, and a null site counts as
    one site. Duplicate lines or rows within a site count once.
    """

    min_sites: int = 5
    site: str = "source"
    sketch_bits: int = 10
    margin: float = 5.0
    original_share: float = 0.5

    def __post_init__(self) -> None:
        if self.min_sites < 2:
            raise ValueError(
                "Every line is on one site, so min_sites must be 2 or more"
            )

    def boilerplate(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct boilerplate line.

        The columns are ``line_hash``, ``n_lines``, ``first_id``, ``n_sites`` and ``exact``.
        """
        return self._boilerplate(materialize(self._lines(docs)))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_removed`` for each row.

        Boilerplate is removed everywhere except in its original document. Other lines are
        unchanged, regardless of text length. A null text stays null and has zero lines. Null ids
        and duplicate rows are preserved. Other columns are ignored, and empty input produces an
        empty result.
        """
        cleaned = self._cleaned(docs.select("doc_id", "text", self.site))
        return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with text cleaned as in ``report``, dropping boilerplate-only rows."""
        retained = self._cleaned(docs).filter(
            (col("n_removed") == 0) | has_word(col("text"))
        )
        updated_row = col("row").withField("text", col("text"))
        return retained.select(updated_row.alias("row")).select("row.*")

    def _lines(self, docs: DataFrame) -> DataFrame:
        site = xxhash64(self.site).alias("site")
        size = octet_length("text").alias("text_bytes")
        keyed_docs = docs.select(*_row_key(), "doc_id", site, size, "text")
        doc_cols = keyed_docs.drop("text").columns
        line_cols = line_hash("line").alias("line_hash"), octet_length("line").alias(
            "n_bytes"
        )
        lines = posexplode(split("text", "\n")).alias("line_no", "line")
        return (
            keyed_docs.select(*doc_cols, lines)
            .filter(has_word(col("line")))
            .select(*doc_cols, "line_no", *line_cols)
        )

    def _boilerplate(self, lines: DataFrame) -> DataFrame:
        standard_error = 1.04 / math.sqrt(2**self.sketch_bits)
        error_margin = math.ceil(self.min_sites * self.margin * standard_error)
        estimated_sites = hll_sketch_estimate(hll_sketch_agg("site", self.sketch_bits))
        first_id = F.min("doc_id").alias("first_id")
        candidates = materialize(
            lines.groupBy("line_hash")
            .agg(
                count("*").alias("n_lines"), first_id, estimated_sites.alias("n_sites")
            )
            .filter(col("n_lines") >= self.min_sites)
            .filter(col("n_sites") >= self.min_sites - error_margin)
            .withColumn("exact", col("n_sites") <= self.min_sites + error_margin)
        )
        borderline = candidates.filter("exact").drop("n_sites")
        exact_counts = (
            join_skewed(lines, borderline, ["line_hash"], "n_lines")
            .groupBy(*borderline.columns)
            .agg(count_distinct("site").alias("n_sites"))
            .filter(col("n_sites") >= self.min_sites)
        )
        return materialize(candidates.filter(~col("exact")).unionByName(exact_counts))

    def _cuts(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to remove (``cut``) for each row that contains boilerplate."""
        boilerplate = self._boilerplate(lines).select(
            "line_hash", "n_lines", "first_id"
        )
        owned_line = when(
            col("doc_id") == col("first_id"), struct("line_no", "n_bytes")
        )
        is_original = array_sum(col("own.n_bytes")) > self.original_share * col(
            "text_bytes"
        )
        to_remove = when(is_original, array_except("found", "own.line_no")).otherwise(
            col("found")
        )
        return materialize(
            join_skewed(lines, boilerplate, ["line_hash"], "n_lines")
            .groupBy(*_ROW_KEY, "text_bytes")
            .agg(
                collect_set("line_no").alias("found"),
                collect_set(owned_line).alias("own"),
            )
            .select(*_ROW_KEY, to_remove.alias("cut"))
        )

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        removals = self._cuts(materialize(self._lines(docs)))
        keyed_docs = docs.select(*_row_key(), struct("*").alias("row"))
        text, to_remove = col("row.text"), col("cut")
        return join_wide(keyed_docs, removals, _ROW_KEY, "left").select(
            "row",
            when(to_remove.isNull(), text)
            .otherwise(_remove_lines(text, to_remove))
            .alias("text"),
            coalesce(array_size(split(text, "\n")), lit(0))
            .cast("bigint")
            .alias("n_lines"),
            coalesce(array_size(to_remove), lit(0)).cast("bigint").alias("n_removed"),
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
        return transform(remaining, lambda line_no: lines[line_no])

    return concat_ws("\n", let(split(text, "\n"), filter_lines))
