"""Names and order of the 402 feature columns, grouped into four blocks and seven views."""

from collections.abc import Iterable

TEXT_FIELDS = ("title", "abstract")
RECORD_KEY = ("split", "id")

PCA_RANK = 128
SVD_RANK = 64

COUNT_STATISTICS = (
    "num_chars",
    "num_exclamation_marks",
    "num_question_marks",
    "num_punctuation",
    "num_symbols",
    "num_words",
    "num_unique_words",
)
RATIO_STATISTICS = ("words_vs_unique", "words_vs_chars")
STATISTICS = COUNT_STATISTICS + RATIO_STATISTICS
# Models use only these: cleaning removes punctuation and symbols, and the ratios derive from the counts.
MODEL_STATISTICS = ("num_chars", "num_words", "num_unique_words")


def statistic_columns(statistics: Iterable[str]) -> tuple[str, ...]:
    """Return the column names for the given statistics, title columns before abstract columns."""
    return tuple(f"{field}_{name}" for field in TEXT_FIELDS for name in statistics)


def vector_element_columns(vector_name: str, dimension: int) -> tuple[str, ...]:
    """Return the flat column names for a vector's elements: ``name_000``, ``name_001`` and so on."""
    return tuple(f"{vector_name}_{index:03}" for index in range(dimension))


# Vector names and dimensions for each feature block.
BLOCK_VECTORS = {
    "embed": {"embed_pca": PCA_RANK},
    "tfidf": {f"{field}_tfidf_svd": SVD_RANK for field in TEXT_FIELDS},
    "count": {f"{field}_count_svd": SVD_RANK for field in TEXT_FIELDS},
}
VECTOR_WIDTHS = {
    name: dim for block in BLOCK_VECTORS.values() for name, dim in block.items()
}

BLOCK_COLUMNS = {"stats": statistic_columns(STATISTICS)} | {
    block: tuple(
        column
        for name, dim in vectors.items()
        for column in vector_element_columns(name, dim)
    )
    for block, vectors in BLOCK_VECTORS.items()
}
BLOCKS = tuple(BLOCK_COLUMNS)
FEATURE_COLUMNS = tuple(name for names in BLOCK_COLUMNS.values() for name in names)
MODEL_BLOCK_COLUMNS = BLOCK_COLUMNS | {"stats": statistic_columns(MODEL_STATISTICS)}

VIEW_BLOCKS = {
    "all": ("stats", "embed", "tfidf", "count"),
    "embed_only": ("stats", "embed"),
    "tfidf_only": ("stats", "tfidf"),
    "count_only": ("stats", "count"),
    "tfidf_embed": ("stats", "embed", "tfidf"),
    "embed_count": ("stats", "embed", "count"),
    "count_tfidf": ("stats", "tfidf", "count"),
}
VIEWS = tuple(VIEW_BLOCKS)
DEFAULT_VIEW = "tfidf_embed"


def view_blocks(view: str) -> tuple[str, ...]:
    """Return the blocks that make up a view, in feature order."""
    if view not in VIEW_BLOCKS:
        raise ValueError(
            f"Unknown feature view {view!r}; choose from {', '.join(VIEWS)}"
        )
    return VIEW_BLOCKS[view]


def view_columns(view: str) -> tuple[str, ...]:
    """Return a view's feature column names in model input order."""
    return tuple(
        name for block in view_blocks(view) for name in MODEL_BLOCK_COLUMNS[block]
    )
