"""Assess document quality by comparing character and word distributions to language references.

Uses only built-in Spark expressions and never shuffles document text.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    median,
    posexplode,
    regexp_replace,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from textscreen.llm.expressions import has_word, let
from textscreen.operators.lookups import collect_bounded
from textscreen.sources.storage import materialize

CHARACTER_CLASSES = (
    "small or caseless",
    "white space",
    "capital",
    "digit",
    "punctuation",
    "other",
)
# An explicit ASCII character class matches much faster, so use it to strip most of the text first.
_ASCII_LOWERCASE_OR_SPACE = f"[{string.ascii_lowercase} ]+"
_LOWERCASE_OR_WHITESPACE = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x09-\x0D]+"
_RARE_CLASS_PATTERNS = (r"[\p{Lu}\p{Lt}]+", r"\p{N}+", r"[\p{P}&&[^#*%\&]]+")
_SYMBOLS = "[#*$%&|<>]+"
# Limit the size of the references: they are embedded in the plan, which is sent to every task.
REFERENCE_BYTES = 4 << 20
_REFERENCES_SCHEMA = (
    "array<struct<language: string, common_words: array<string>, "
    "word_shares: array<double>, class_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Word and character class distributions of a typical document in one language.

    ``word_shares`` has a proportion for each of the ``common_words``, followed by one for all other
    words. ``class_shares`` has one for each of the ``CHARACTER_CLASSES``. Each sums to 1.
    """

    language: str
    common_words: Sequence[str]
    word_shares: Sequence[float] = ()
    class_shares: Sequence[float] = ()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. A histogram is only evaluated if it has at least ``min_class_sample``
    characters or ``min_word_sample`` words. Short texts still diverge due to sampling noise, so
    ``chance_allowance`` times the expected divergence for the sample size is added to the squared
    distance threshold. The last three settings are used by ``fit_references``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    min_class_sample: int = 200
    min_word_sample: int = 80
    chance_allowance: float = 2.0
    n_common: int = 20
    max_common_length: int = 5
    min_documents: int = 10


def _split_on_whitespace(text: Column) -> Column:
    """Split text on each ASCII whitespace character, keeping empty strings."""
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _to_proportions(counts: Column, total: Column) -> Column:
    """Convert ``counts`` to proportions of ``total``, appending a bin for the remainder."""
    all_counts = let(
        counts, lambda values: concat(values, array(total - _array_sum(values)))
    )
    return transform(all_counts, lambda count: count / greatest(total, lit(1)))


def _parse_text(references: Sequence[LanguageReference]) -> Column:
    """Parse ``text`` into the fields shared by several metrics; null text is treated as empty."""
    text = coalesce("text", lit(""))
    common_words = sorted(
        {word for reference in references for word in reference.common_words}
    )

    def build_struct(tokens: Column, n_chars: Column) -> Column:
        rare_chars = regexp_replace(
            regexp_replace(text, _ASCII_LOWERCASE_OR_SPACE, ""),
            _LOWERCASE_OR_WHITESPACE,
            "",
        )
        return struct(
            array_remove(tokens, "").alias("words"),
            F.filter(tokens, lambda word: word.isin(common_words)).alias("common"),
            n_chars.alias("n_chars"),
            (n_chars - (size(tokens) - 1)).alias("word_chars"),
            rare_chars.alias("rarer"),
        )

    return let(
        _split_on_whitespace(text),
        lambda tokens: let(length(text), lambda n: build_struct(tokens, n)),
    )


def _histograms(parsed: Column) -> Column:
    """Compute word and character totals, character class proportions and common word counts."""
    class_counts = array(
        parsed.word_chars - length(parsed.rarer),
        parsed.n_chars - parsed.word_chars,
        *(
            _count_matching_chars(parsed.rarer, pattern)
            for pattern in _RARE_CLASS_PATTERNS
        ),
    )
    words = parsed.common
    distinct = array_distinct(parsed.common)
    counts = transform(
        distinct, lambda word: size(words) - size(array_remove(words, word))
    )
    return struct(
        size(parsed.words).alias("n_words"),
        parsed.n_chars.alias("n_chars"),
        _to_proportions(class_counts, parsed.n_chars).alias("class_shares"),
        map_from_arrays(distinct, counts).alias("word_counts"),
    )


def _word_proportions(histograms: Column, common_words: Column) -> Column:
    counts = transform(
        common_words, lambda word: zeroifnull(histograms.word_counts[word])
    )
    return _to_proportions(counts, histograms.n_words)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two distributions: 0 if equal, 1 if disjoint."""

    def divergence(p: Column, q: Column) -> Column:
        return sum(
            when(x > 0, x * log2(2 * x / (p + q)) / 2).otherwise(0.0) for x in (p, q)
        )

    return sqrt(greatest(_array_sum(zip_with(left, right, divergence)), lit(0.0)))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), has_word)
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the
    low bits, so sorting makes duplicates adjacent. Adjacent trigrams with equal hashes are compared
    word by word to rule out hash collisions.
    """
    n_trigrams = size(words) - 2

    def build_sorted_keys(mask: Column) -> Column:
        def pack_keys(second: Column, third: Column) -> Column:
            return transform(
                F.slice(words, 1, n_trigrams),
                lambda w, i: xxhash64(w, second[i], third[i])
                .bitwiseOR(mask)
                .bitwiseXOR(i),
            )

        second_words, third_words = (
            F.slice(words, start, n_trigrams) for start in (2, 3)
        )
        return sort_array(
            let(second_words, lambda b: let(third_words, lambda c: pack_keys(b, c)))
        )

    def count_covered(keys: Column, mask: Column) -> Column:
        def find_hash_matches(next_keys: Column) -> Column:
            all_but_last = sequence(lit(0), n_trigrams - 2)
            return F.filter(
                all_but_last, lambda i: keys[i].bitwiseOR(mask) >= next_keys[i]
            )

        def get_duplicate_positions(i: Column) -> Column:
            starts = [
                bitwise_not(keys[n]).bitwiseAND(mask).cast("int") for n in (i, i + 1)
            ]
            first, second = (F.slice(words, start + 1, 3) for start in starts)
            return when(first == second, concat(*(sequence(n, n + 2) for n in starts)))

        positions = transform(
            let(F.slice(keys, 2, n_trigrams), find_hash_matches),
            get_duplicate_positions,
        )
        return size(array_distinct(flatten(array_compact(positions))))

    position_mask = F.pow(2, length(F.bin(n_trigrams))).cast("bigint") - 1
    count = let(
        position_mask,
        lambda mask: let(
            build_sorted_keys(mask), lambda keys: count_covered(keys, mask)
        ),
    )
    return when(n_trigrams > 1, count).otherwise(0)


def _build_profile(references: Sequence[LanguageReference]) -> Column:
    """Build a text's quality profile: the ``counts`` for the base rules and its ``histograms``."""

    def compute_metrics(parsed: Column) -> Column:
        counts = {
            "n_words": size(parsed.words),
            "word_chars": parsed.word_chars,
            "n_symbols": _count_matching_chars(parsed.rarer, _SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(coalesce("text", lit(""))),
            "n_repeat_words": _count_repeated_words(parsed.words),
        }
        return struct(
            struct(*(n.cast("bigint").alias(name) for name, n in counts.items())).alias(
                "counts"
            ),
            _histograms(parsed).alias("histograms"),
        )

    return let(_parse_text(references), compute_metrics)


def _candidates(references: Sequence[LanguageReference], language: Column) -> Column:
    """Return the references that match ``language``, or all references if it is null."""
    all_refs = from_json(
        lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_SCHEMA
    )
    return F.filter(
        all_refs, lambda ref: language.isNull() | (ref.language == language)
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules(), language_col: str = "lang"
) -> list[LanguageReference]:
    """Fit a reference for each language with ``min_documents`` texts of ``min_words`` or more words.

    Common words approximate a language's function words, which are short. They are the top
    ``n_common`` words by document frequency that have at most ``max_common_length`` characters and
    appear in over half of those texts; ties are broken lexicographically. Each proportion is the
    median across those texts. This makes the reference robust to junk, to a single huge document,
    and to duplicates of one document making up a third of the corpus.
    """
    texts = docs.select(col(language_col).alias("language"), "text")
    base_refs = _find_common_words(texts, rules)
    return _fit_distributions(
        base_refs, texts, let(_parse_text(base_refs), _histograms), rules
    )


def _fit_distributions(
    base_refs: Sequence[LanguageReference],
    df: DataFrame,
    histograms: Column,
    rules: QualityRules,
) -> list[LanguageReference]:
    language_ref = get(_candidates(base_refs, col("language")), 0)

    def get_bin_shares(hist: Column) -> Column:
        shares = concat(
            hist.class_shares, _word_proportions(hist, language_ref.common_words)
        )
        return when(hist.n_words >= rules.min_words, shares)

    # Rounding keeps cardinality low, so the exact median needs little memory in any group.
    medians = (
        df.filter(language_ref.isNotNull())
        .select(
            "language",
            posexplode(let(histograms, get_bin_shares)).alias("bin", "share"),
        )
        .groupBy("language", "bin")
        .agg(median(rint(col("share") * 2000)).alias("share"))
    )
    shares = {(row.language, row.bin): row.share for row in medians.collect()}

    def add_distributions(ref: LanguageReference) -> LanguageReference:
        n_classes = len(CHARACTER_CLASSES)
        bin_shares = [
            shares[ref.language, n]
            for n in range(n_classes + len(ref.common_words) + 1)
        ]
        word_shares = _normalize(bin_shares[n_classes:])
        class_shares = _normalize(bin_shares[:n_classes])
        return LanguageReference(
            ref.language, ref.common_words, word_shares, class_shares
        )

    return [add_distributions(ref) for ref in base_refs]


def _normalize(values: Sequence[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]


def _find_common_words(
    texts: DataFrame, rules: QualityRules
) -> list[LanguageReference]:
    def get_eligible_words(words: Column) -> Column:
        # Add an empty-string sentinel to each text. Its count is the text count, so it ranks first.
        return when(size(words) >= rules.min_words, array_append(words, ""))

    words = let(array_remove(_split_on_whitespace(col("text")), ""), get_eligible_words)
    window = Window.partitionBy("language").orderBy(desc("count"), "word")
    n_texts = col("n")
    top_words = (
        texts.dropna()
        .select("language", explode(array_distinct(words)).alias("word"))
        .filter(length("word") <= rules.max_common_length)
        .groupBy("language", "word")
        .count()
        .filter(2 * col("count") > rules.min_documents)
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") <= rules.n_common + 1)
        .withColumn("n", F.first("count").over(window))
        .filter((n_texts >= rules.min_documents) & (2 * col("count") > n_texts))
    )
    rows = collect_bounded(materialize(top_words), "The common words", REFERENCE_BYTES)
    words: dict[str, list[str]] = {}
    for row in rows.sort_by("rank").to_pylist():
        words.setdefault(row["language"], []).append(row["word"])
    return [
        LanguageReference(language, words[language][1:]) for language in sorted(words)
    ]


def _assess_profile(
    profile: Column,
    language: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    def assess(doc_profile: Column) -> Column:
        def compute_distances(ref: Column) -> Column:
            word_shares = _word_proportions(doc_profile.histograms, ref.common_words)
            class_shares = doc_profile.histograms.class_shares
            return struct(
                jensen_shannon_distance(word_shares, ref.word_shares).alias(
                    "word_distance"
                ),
                jensen_shannon_distance(class_shares, ref.class_shares).alias(
                    "class_distance"
                ),
                ref.language.alias("language"),
                size(ref.word_shares).alias("word_bins"),
            )

        closest = array_min(
            transform(_candidates(references, language), compute_distances)
        )
        return let(
            closest, lambda best_match: _build_verdict(doc_profile, best_match, rules)
        )

    return let(profile, assess)


def _build_verdict(profile: Column, closest: Column, rules: QualityRules) -> Column:
    counts = profile.counts
    n_chars = profile.histograms.n_chars

    def exceeds_limit(
        distance: Column, limit: float, n_bins: Column | int, sample_size: Column
    ) -> Column:
        expected_divergence = (n_bins - 1) / (
            8 * math.log(2) * greatest(sample_size, lit(1))
        )
        return distance**2 > limit**2 + rules.chance_allowance * expected_divergence

    class_distance = when(n_chars >= rules.min_class_sample, closest.class_distance)
    word_distance = when(counts.n_words >= rules.min_word_sample, closest.word_distance)
    too_short = counts.n_words < rules.min_words
    repetitive = 100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    classes_diverge = exceeds_limit(
        class_distance, rules.max_class_distance, len(CHARACTER_CLASSES), n_chars
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(classes_diverge, "characters")
        .when(
            exceeds_limit(
                word_distance,
                rules.max_word_distance,
                closest.word_bins,
                counts.n_words,
            ),
            "words",
        )
    )
    return (
        counts.withField("base_failed", too_short | repetitive)
        .withField("kept", reason.isNull())
        .withField("reason", reason)
        .withField("reference", closest.language)
        .withField("class_distance", class_distance)
        .withField("word_distance", word_distance)
    )


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
    language_col: str = "lang",
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for every row of ``docs``.

    By default, references are fitted on ``docs`` as in ``fit_references``. Words are delimited by
    ASCII whitespace. The result contains ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by trigrams that occur more than once;
    - ``base_failed``, ``kept`` and the rejection ``reason``;
    - the ``reference`` language, and the Jensen-Shannon ``class_distance`` and ``word_distance``
      to it, each of which is null if the text is below its minimum sample size.

    Null or empty text has no words and fails the base rules. Text is never truncated. A null
    language uses the reference with the smallest word distance, with ties broken by name. A
    language without a reference has null distances and is checked against the base rules only. Rows
    are assessed independently, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = docs.select("doc_id", col(language_col).alias("language"), "text")
    base_refs = (
        _find_common_words(texts.drop("doc_id"), rules)
        if references is None
        else references
    )
    profiles = texts.select(
        "doc_id", "language", _build_profile(base_refs).alias("profile")
    )
    if references is None:
        # Reuse the small profiles for both fitting and assessment to save a pass over the text.
        profiles = materialize(profiles)
        references = _fit_distributions(
            base_refs, profiles, col("profile.histograms"), rules
        )
    quality = _assess_profile(col("profile"), col("language"), references, rules)
    return profiles.select("doc_id", quality.alias("quality")).select(
        "doc_id", "quality.*"
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    language_col: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    return docs.filter(
        _assess_profile(
            _build_profile(references), col(language_col), references, rules
        ).kept
    )
