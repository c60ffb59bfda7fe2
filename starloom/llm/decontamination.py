"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and items are normalised to *templates*: lower-case tokens with numbers, units and names replaced by typed
placeholders. The templates are joined on sliding-window hashes. Windows that match at the same offset form a *passage*,
whose placeholder values must be consistent: a value repeated in the item maps to the same replacement throughout, and
distinct names stay distinct. This distinguishes a re-parameterised question from text that only shares its wording.

Benchmark windows are broadcast in blocks of bounded size, so the corpus is matched without a shuffle and only the
matches are shuffled. Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    ROW_KEY,
    with_columns_no_inline,
    places,
    row_key,
    materialize_to_scratch,
    text_or_empty,
    exclude_rows,
)

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9](?:[0-9.,]*[0-9])?|[$€£¥%°]"
# English number words, common units of measure, and common sentence starters that are not names.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()
_UNITS = """$ € £ ¥ % ° mm cm m km mg g kg ml l lb lbs oz ft mph cent cents dollar dollars euro euros pound pounds
    percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
    yard yards mile miles gram grams kilogram kilograms ounce ounces ton tons liter liters litre litres gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
_SENTENCE_STARTERS = """a after all an and are as at before but by can did do does each find for from he her his how i if in is it
    its of on she so that the their then there these they this to was we what when where which while who why with
    you""".split()


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that decide whether a document contains a benchmark item.

    A window has ``window`` tokens (or the whole item, if shorter) and needs at least ``min_literals`` non-placeholder
    tokens. Consistent passages must cover ``min_tokens`` tokens of the item, or a ``min_coverage`` fraction of it.
    Each pass over the corpus broadcasts about ``block_windows`` windows, so larger benchmarks need multiple passes.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 10
    min_coverage: float = 0.7
    block_windows: int = 1_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Check each row of ``docs`` for items from ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``item_id``, ``matched_tokens``, ``coverage`` and
    ``reparameterised`` for the item with the most matched tokens (ties go to the lowest id). Punctuation and
    whitespace are ignored, and all-uppercase or all-lowercase copies are also detected.

    Null and empty texts never match, on either side, and long texts are not truncated. Ids are passed through, even
    if null or duplicated, and duplicate items count once. Other columns are ignored. An empty corpus returns no rows,
    and an empty benchmark marks every document as clean.
    """
    ranked_match = F.struct(
        (-F.col("matched_tokens")).alias("order"),
        "item_id",
        "coverage",
        "reparameterised",
    )
    doc_matches = (
        _find_item_matches(docs, benchmark, rules)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n"), F.min(ranked_match).alias("best"))
    )
    return (
        docs.select(*row_key(), "doc_id")
        .join(doc_matches, ROW_KEY, "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.order"), F.lit(0))
            .cast("bigint")
            .alias("matched_tokens"),
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_rows(
        docs,
        materialize_to_scratch(
            _find_item_matches(docs, benchmark, rules).select(*ROW_KEY), "contaminated"
        ),
    )


def _with_template(texts: DataFrame, mask_names: Column) -> DataFrame:
    """Replace ``text`` with its lower-case tokens (``values``) and their placeholder-masked form (``template``)."""

    def mask_token(token: Column, lowercased: Column) -> Column:
        is_name = (
            mask_names
            & (token != lowercased)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
            & ~lowercased.isin(_SENTENCE_STARTERS)
        )
        starts_with_digit = (lowercased >= "0") & (lowercased < ":")
        return (
            F.when(starts_with_digit | lowercased.isin(_NUMBER_WORDS), NUMBER)
            .when(lowercased.isin(_UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(lowercased)
        )

    tokenized = with_columns_no_inline(
        texts, tokens=F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)
    )
    tokenized = with_columns_no_inline(tokenized, values=F.transform("tokens", F.lower))
    return with_columns_no_inline(
        tokenized, template=F.zip_with("tokens", "values", mask_token)
    ).drop("text", "tokens")


def _sliding_windows(templates: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per window of ``width`` tokens, with its ``start`` offset and its hash as the join ``key``."""
    start, width = F.col("start"), F.col("width")
    windows = templates.select(
        "*", F.explode(places(F.size("template") - width + 1)).alias("start")
    )
    tokens = (
        F.when(width > i, F.get("template", start + i)) for i in range(rules.window)
    )
    return windows.withColumn("key", F.xxhash64(*tokens))


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build each item's windows with and without name masking, since names are undetectable in single-case copies."""
    items = benchmark.select(
        F.struct("item_id", F.hash("text").alias("version")).alias("item"),
        "text",
        F.explode(F.lit([True, False])).alias("mask_names"),
    )
    templates = _with_template(items, F.col("mask_names"))
    windows = _sliding_windows(
        templates.withColumn("width", F.least(F.size("template"), F.lit(rules.window))),
        rules,
    ).select(
        "key",
        "item",
        F.size("template").alias("item_tokens"),
        F.col("start").alias("item_start"),
        _slice_window("template").alias("item_template"),
        _slice_window("values").alias("item_values"),
    )
    literals = F.filter("item_template", lambda token: ~token.isin(NUMBER, UNIT, NAME))
    return windows.filter(F.size(literals) >= max(rules.min_literals, 1)).distinct()


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join document windows to item windows with the same template, keeping the slot values from both sides."""
    index = materialize_to_scratch(
        _benchmark_windows(benchmark, rules), "benchmark-windows"
    )
    n_windows, widths = index.agg(
        F.count("*"), F.collect_set(F.size("item_template"))
    ).first()
    n_blocks = max(-(-n_windows // rules.block_windows), 1)
    block_id = F.pmod(F.xxhash64("item", "item_start"), F.lit(n_blocks))

    templates = _with_template(docs.select(*row_key(), "text"), F.lit(True))
    windows = _sliding_windows(
        templates.withColumn("width", F.explode(F.lit(widths or [rules.window]))), rules
    )

    block_matches = (
        windows.join(F.broadcast(index.filter(block_id == block)), "key")
        for block in range(n_blocks)
    )
    sliced_matches = (
        matches.withColumns(
            {name: _slice_window(name) for name in ("template", "values")}
        )
        for matches in block_matches
    )
    slots = F.arrays_zip("item_template", "item_values", "values")
    return (
        reduce(DataFrame.unionByName, sliced_matches)
        .filter(F.col("template") == F.col("item_template"))
        .select(
            *ROW_KEY,
            "item",
            "item_tokens",
            (F.col("start") - F.col("item_start")).alias("shift"),
            F.sequence("item_start", F.col("item_start") + F.col("width") - 1).alias(
                "covered"
            ),
            (F.col("values") == F.col("item_values")).alias("verbatim"),
            slots.cast("array<struct<kind: string, was: string, now: string>>").alias(
                "slots"
            ),
        )
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _find_item_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the (document row, item) pairs that satisfy ``rules``. Each aggregation group is bounded by one item."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    passages = (
        _match_windows(docs, benchmark, rules)
        .groupBy(*ROW_KEY, "item", "item_tokens", "shift")
        .agg(
            _collect_array_union("covered").alias("covered"),
            _collect_array_union(F.when(F.col("verbatim"), F.col("covered"))).alias(
                "verbatim"
            ),
            _collect_array_union(
                F.filter("slots", lambda slot: slot["kind"].isin(NUMBER, UNIT, NAME))
            ).alias("slots"),
        )
    )
    doc_names = F.filter("slots", lambda slot: slot["kind"] == NAME)["now"]
    is_consistent = all_distinct(F.col("slots.was")) & all_distinct(doc_names)
    pairs = passages.groupBy(*ROW_KEY, "item", "item_tokens").agg(
        F.size(
            _collect_array_union(
                F.when(is_consistent, F.col("covered")).otherwise(F.col("verbatim"))
            )
        ).alias("matched_tokens"),
        F.size(_collect_array_union("verbatim")).alias("verbatim_tokens"),
    )
    return pairs.select(
        *ROW_KEY,
        "item.item_id",
        "matched_tokens",
        (F.col("matched_tokens") / F.col("item_tokens")).alias("coverage"),
        (F.col("matched_tokens") > F.col("verbatim_tokens")).alias("reparameterised"),
    ).filter(
        (F.col("matched_tokens") >= rules.min_tokens)
        | (F.col("coverage") >= rules.min_coverage)
    )
