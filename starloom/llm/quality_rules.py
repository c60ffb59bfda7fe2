"""Quality rules that compare each document with a per-language reference. Uses only built-in Spark functions.

Each document has two histograms: characters by class, and words by frequency rank in its language. The references
are derived from the corpus itself. A language's common words are those with the highest document frequency, and its
reference histograms are the medians over its documents, which are robust to a minority of low-quality documents.

Texts are scanned twice, for the common words and for the histograms, and profiled within their partitions. Only word
counts and one small profile per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    with_columns_no_inline,
    places,
    row_key,
    materialize_to_scratch,
    text_or_empty,
    exclude_rows,
)
from starloom.operators.ranking import top_n_per_group

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Bin edges for the frequency ranks of common words; all other words fall into one extra bin.
_RANK_BANDS = (0, 2, 8, 32)
# Character classes: lowercase and caseless letters, the four counted classes below, and a catch-all for the rest.
_PLAIN_LETTERS_AND_SPACE = r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOLS, _CAPITALS, _DIGITS, _PUNCTUATION = (
    "#*$%&|<>",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:'\"()\-",
)
_COUNTED_CHAR_CLASSES = (_SYMBOLS, _CAPITALS, _DIGITS, _PUNCTUATION)
_REPEAT_WINDOW_WORDS = 3
_SHARE_SCALE = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated three-word
    windows. The Jensen-Shannon distances (0 to 1) between its histograms and the references are limited by
    ``max_char_distance`` and ``max_word_distance``. To allow for sampling noise in short texts, ``chance / n_words``
    is added to the square of each limit.

    A language gets a reference if its most common word appears in at least ``min_reference_documents`` documents.
    Only the ``max_languages`` largest languages qualify, which bounds the data that is collected and broadcast.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.16
    max_word_distance: float = 0.2
    chance: float = 3.0
    min_reference_documents: int = 10
    max_languages: int = 256


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a pass/fail flag for each row of ``docs``, which must also have a ``lang`` column.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, ``language`` (the reference language used),
    ``char_distance`` and ``word_distance``.

    A document with a null language is compared with the language whose common words it uses most, with ties broken by
    name. The same fallback applies if its language has no reference, but only characters are compared. If there are
    no references at all, the distances are null and only the base rules apply. Null and empty texts fail the base
    rules, and long texts are never truncated. Ids are passed through, including nulls and duplicates. Other columns
    are ignored. Empty input produces empty output.
    """
    return _compute_verdicts(docs, rules).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return exclude_rows(
        docs,
        materialize_to_scratch(
            _compute_verdicts(docs, rules).filter("NOT kept").select(*ROW_KEY),
            "low-quality",
        ),
    )


def find_common_words(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, list[str]]:
    """Return the top alphabetic words for each reference language, in descending order of document frequency."""
    words = docs.dropna(subset="lang").select(
        "lang", F.explode(F.array_distinct(_split_on_whitespace())).alias("word")
    )
    doc_frequencies = words.filter(F.col("word") != "").groupBy("lang", "word").count()
    # Apply the regex after aggregating so that it runs once per distinct word.
    eligible_count = F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"), F.col("count"))
    top_words = top_n_per_group(
        doc_frequencies.withColumn("n", eligible_count),
        ["lang"],
        [F.desc("n"), F.asc("word")],
        _RANK_BANDS[-1],
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    word_lists = (
        top_words.filter("n > 0")
        .groupBy("lang")
        .agg(words_by_rank, F.max("n").alias("size"))
    )
    ranked_languages = word_lists.filter(
        F.col("size") >= rules.min_reference_documents
    ).orderBy(F.desc("size"), "lang")
    return {
        lang: words
        for lang, words, _ in ranked_languages.limit(rules.max_languages).collect()
    }


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the distance (0 to 1) between two histograms of any scale, or null if either is null or empty."""

    def normalize(histogram: Column) -> Column:
        return F.transform(
            histogram, lambda count: F.try_divide(count, _array_sum(histogram))
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _split_on_whitespace() -> Column:
    """Split the text on every ASCII whitespace character, which is twice as fast as matching words with a regex."""
    text = text_or_empty()
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.split(text, " ")


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    profiles = materialize_to_scratch(
        _compute_profiles(docs, find_common_words(docs, rules), rules),
        "quality-profiles",
    )
    df = profiles.join(
        F.broadcast(_build_reference_histograms(profiles)), "language", "left"
    )
    df = with_columns_no_inline(
        df,
        char_distance=jensen_shannon_distance(
            F.col("char_counts"), F.col("usual_chars")
        ),
        word_distance=jensen_shannon_distance(
            F.col("word_counts"), F.col("usual_words")
        ),
    )

    def is_within_limit(distance_col: str, limit: float) -> Column:
        max_squared_distance = limit**2 + F.try_divide(F.lit(rules.chance), "n_words")
        return F.coalesce(F.col(distance_col) ** 2 <= max_squared_distance, F.lit(True))

    matches_reference = is_within_limit(
        "char_distance", rules.max_char_distance
    ) & is_within_limit("word_distance", rules.max_word_distance)
    passes_rules = (~F.col("base_failed") & matches_reference).alias("kept")
    return df.select(
        *ROW_KEY,
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        passes_rules,
        "language",
        "char_distance",
        "word_distance",
    )


def _compute_profiles(
    docs: DataFrame, common_words: Mapping[str, Sequence[str]], rules: QualityRules
) -> DataFrame:
    """Compute the base metrics and histograms for each row."""
    df = with_columns_no_inline(
        docs.select(*row_key(), "doc_id", "lang", text_or_empty()),
        parts=_split_on_whitespace(),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Run the cheap ASCII regex first to shrink the input to the slower Unicode one.
        marked=F.regexp_replace(
            F.regexp_replace("text", "[a-z ]+", ""), _PLAIN_LETTERS_AND_SPACE, ""
        ),
    )
    df = with_columns_no_inline(
        df,
        words=F.array_remove("parts", ""),
        word_chars=F.length("text") - F.size("parts") + 1,
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
    )
    all_common_words = sorted(
        {word for words in common_words.values() for word in words}
    )
    df = with_columns_no_inline(
        df,
        windows=_hash_word_windows(F.col("words")),
        common=F.filter("words", lambda word: word.isin(all_common_words)),
        classes=F.array(
            *(
                F.length(F.regexp_replace("marked", f"[^{char_class}]+", ""))
                for char_class in _COUNTED_CHAR_CLASSES
            )
        ),
    )
    df = with_columns_no_inline(
        df,
        n_words=F.size("words"),
        n_symbols=F.col("classes")[_COUNTED_CHAR_CLASSES.index(_SYMBOLS)],
        n_repeat_words=_count_repeated_words(F.col("windows")),
        fit=_best_matching_language(common_words),
    )
    n_plain_letters = F.col("word_chars") - F.length("marked")
    n_other_chars = F.length("marked") - _array_sum(F.col("classes"))
    word_counts = F.concat(
        "fit.bands", F.array(F.col("n_words") - _array_sum(F.col("fit.bands")))
    )
    df = df.select(
        *ROW_KEY,
        "doc_id",
        *(F.col(name).cast("bigint") for name in BASE_METRICS),
        "fit.language",
        F.concat("classes", F.array(n_plain_letters, n_other_chars)).alias(
            "char_counts"
        ),
        F.when(
            F.isnull("lang") | (F.col("lang") == F.col("fit.language")), word_counts
        ).alias("word_counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each three-word window."""
    starts = places(F.size(words) - _REPEAT_WINDOW_WORDS + 1)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + i] for i in range(_REPEAT_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Most texts have no duplicates and skip the sort."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["key"].isin(
                F.get(sorted_windows, index - 1)["key"],
                F.get(sorted_windows, index + 1)["key"],
            )

        covered_positions = F.transform(
            F.filter(sorted_windows, is_duplicate)["at"],
            lambda start: F.sequence(start, start + _REPEAT_WINDOW_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda key, start: F.struct(key.alias("key"), start.alias("at"))
        )
    )
    # Wrap the sorted windows in a single-element array so they are evaluated once and bound to the lambda variable.
    count = F.transform(F.array(sorted_windows), count_covered_words)[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )


def _best_matching_language(common_words: Mapping[str, Sequence[str]]) -> Column:
    """Return a row's reference ``language`` and its word count in each of that language's rank ``bands``."""
    if not common_words:
        return F.struct(
            F.lit(None).cast("string").alias("language"),
            F.array(F.lit(0)).alias("bands"),
        )
    languages = F.array(
        *(
            F.struct(F.lit(lang).alias("lang"), F.lit(list(words)).alias("words"))
            for lang, words in common_words.items()
        )
    )

    def lookup_ranks(language: Column) -> Column:
        ranks = F.transform(
            "common", lambda word: F.array_position(language["words"], word)
        )
        return F.struct(ranks.alias("ranks"), language["lang"].alias("language"))

    def count_by_band(candidate: Column) -> Column:
        def count_in_range(low: int, high: int) -> Column:
            return F.size(
                F.filter(candidate["ranks"], lambda rank: (rank > low) & (rank <= high))
            )

        band_counts = F.array(
            *(count_in_range(*band) for band in pairwise(_RANK_BANDS))
        )
        return F.struct(
            count_in_range(-1, 0).alias("misses"),
            candidate["language"].alias("language"),
            band_counts.alias("bands"),
        )

    has_reference = F.coalesce(F.col("lang").isin(list(common_words)), F.lit(False))
    candidates = F.filter(
        languages, lambda language: ~has_reference | (language["lang"] == F.col("lang"))
    )
    return F.array_min(
        F.transform(F.transform(candidates, lookup_ranks), count_by_band)
    )


def _build_reference_histograms(profiles: DataFrame) -> DataFrame:
    """Compute each bin's median share per language, in thousandths, over the documents that pass the base rules."""

    def compute_bin_shares(histogram_col: str) -> Column:
        def to_bin_struct(count: Column, index: Column) -> Column:
            share = F.round(
                _SHARE_SCALE * F.try_divide(count, _array_sum(F.col(histogram_col)))
            )
            return F.struct(
                F.lit(histogram_col).alias("histogram"),
                index.alias("bin"),
                share.alias("share"),
            )

        return F.transform(histogram_col, to_bin_struct)

    def collect_medians(histogram_col: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("histogram") == histogram_col, F.struct("bin", "share"))
            )
        )["share"]

    valid_profiles = profiles.filter(
        "NOT base_failed AND n_words > 0 AND language IS NOT NULL"
    )
    shares = valid_profiles.select(
        "language",
        F.inline(
            F.concat(
                compute_bin_shares("char_counts"), compute_bin_shares("word_counts")
            )
        ),
    )
    bin_key = ["language", "histogram", "bin"]
    total_docs = F.sum("count").over(Window.partitionBy(*bin_key))
    cumulative_docs = F.sum("count").over(Window.partitionBy(*bin_key).orderBy("share"))
    return (
        shares.groupBy(*bin_key, "share")
        .count()
        .withColumn("share", F.when(2 * cumulative_docs >= total_docs, F.col("share")))
        .groupBy(*bin_key)
        .agg(F.min("share").alias("share"))
        .groupBy("language")
        .agg(
            collect_medians("char_counts").alias("usual_chars"),
            collect_medians("word_counts").alias("usual_words"),
        )
    )
