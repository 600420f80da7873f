"""Count and ratio features for a text column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    length,
    lit,
    regexp_count,
    regexp_replace,
    try_divide,
)

from textscreen.functions.text import words

# Characters counted by each punctuation or symbol statistic.
CHARACTERS_BY_STATISTIC = {
    "num_exclamation_marks": "!",
    "num_question_marks": "?",
    "num_punctuation": ".,;:",
    "num_symbols": "*&$%",
}


def count_characters(text: Column, chars: str) -> Column:
    """Count the occurrences of any character from ``chars`` in the text."""
    return regexp_count(text, lit(rf"[\Q{chars}\E]"))


def text_statistics(text: Column) -> dict[str, Column]:
    """Return the nine text statistics, keyed by name. A ratio is null if its denominator is 0.

    ``words_vs_unique`` is the number of distinct words divided by the total number of words.
    """
    filtered_text = regexp_replace(
        text, rf"[^\Q{''.join(CHARACTERS_BY_STATISTIC.values())}\E]++", ""
    )
    counts = {
        "num_chars": length(text),
        **{
            name: count_characters(filtered_text, chars)
            for name, chars in CHARACTERS_BY_STATISTIC.items()
        },
        "num_words": array_size(words(text)),
        "num_unique_words": array_size(array_distinct(words(text))),
    }
    return {name: count.cast("bigint") for name, count in counts.items()} | {
        "words_vs_unique": try_divide(counts["num_unique_words"], counts["num_words"]),
        "words_vs_chars": try_divide(counts["num_words"], counts["num_chars"]),
    }
