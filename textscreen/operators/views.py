"""Feature views: the subsets of the 402 stored features that models are trained on."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, inline, lit, struct

from textscreen.functions.vectors import pack, unpack
from textscreen.layout import BLOCKS, MODEL_BLOCK_COLUMNS, VECTOR_WIDTHS, view_blocks
from textscreen.schemas import NUMERIC_TYPE, quote_identifier, validate_schema


def get_required_blocks(views: Iterable[str]) -> list[str]:
    """Return the feature blocks used by any of the given views."""
    used_blocks = {block for view in views for block in view_blocks(view)}
    return [block for block in BLOCKS if block in used_blocks]


def validate_blocks(
    features: DataFrame, blocks: Sequence[str], table_name: str
) -> None:
    """Raise unless ``id`` is present and the blocks' model input columns are present and numeric."""
    columns = (column for block in blocks for column in MODEL_BLOCK_COLUMNS[block])
    validate_schema(
        features, {"id": "bigint"} | dict.fromkeys(columns, NUMERIC_TYPE), table_name
    )


def pack_blocks(features: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Select ``id`` and one ``<block>_block`` array per block, omitting statistics no model uses."""
    validate_blocks(features, blocks, "features")
    arrays = (
        pack(MODEL_BLOCK_COLUMNS[block]).alias(f"{block}_block") for block in blocks
    )
    return features.select("id", *arrays)


def view_vector(view: str) -> Column:
    """Concatenate packed blocks into a view's feature vector, in ``layout.view_columns`` order."""
    return concat(*(f"{block}_block" for block in view_blocks(view)))


def unpivot_views(
    packed: DataFrame, keys: Sequence[str], views: Sequence[str]
) -> DataFrame:
    """Unpivot packed blocks to one row of ``keys``, ``view_name`` and ``features`` per row and view."""
    view_structs = [
        struct(lit(view).alias("view_name"), view_vector(view).alias("features"))
        for view in views
    ]
    return packed.select(*keys, inline(array(*view_structs)))


def flatten_vectors(features: DataFrame) -> DataFrame:
    """Expand each feature vector into numbered columns to match the feature file schema."""
    expr_lists = [
        (
            unpack(name, VECTOR_WIDTHS[name])
            if name in VECTOR_WIDTHS
            else [quote_identifier(name)]
        )
        for name in features.columns
    ]
    return features.selectExpr(*(expr for exprs in expr_lists for expr in exprs))
