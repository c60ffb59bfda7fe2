"""Corpus-wide line deduplication, by exact match or within an edit distance of one.

Two lines are one edit apart if and only if deleting a character from one gives the other, or deleting the same
position from both gives the same string (the deletion neighbourhoods of Bocek et al., 2007). Each deletion variant is
hashed with its position to form a join key, and each line is verified against the earliest line with that key. All
lines that share a key are within one edit of each other, so no other pairs need to be compared.

A line has one variant per character, so two lossless filters first prune lines that cannot match: near-duplicates
share their first or last half, and all of their text outside a single block. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    ROW_KEY,
    with_columns_no_inline,
    places,
    row_key,
    materialize_to_scratch,
    text_or_empty,
)
from starloom.operators.joins import lookup_join

_WHITE_SPACE = " \t\v\f\r"
_HALF_STEP = 4
_MIN_BLOCK_CHARS = 16


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every line that is within ``max_edits`` (0 or 1) character edits of an earlier line.

    Lines are split on line feeds and trimmed before comparison. They are ordered by ``doc_id``, then by position in
    the text, and an earlier line counts even if it is itself removed. Lines shorter than ``min_chars`` only match
    exactly, and blank lines are always kept. Returns one row per input row: ``doc_id``, the deduplicated ``text``,
    the ``carry`` columns, ``n_lines`` (non-blank), ``n_removed`` and ``n_near`` (removed lines that were not exact
    duplicates).

    Null and empty texts are unchanged, and long lines are never truncated. Null ids sort last, and rows with the
    same id are ordered by a hash of their text. Duplicate rows are treated as one document and get the same result.
    Other columns are ignored. Empty input produces empty output.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1.")
    texts = docs.select(*row_key(), "text")
    first_occurrences = materialize_to_scratch(
        _find_first_occurrences(texts, min_chars), "first-lines"
    )
    line_flags = first_occurrences.select("place.*", F.lit(False).alias("is_near"))
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            materialize_to_scratch(
                _find_candidate_lines(texts, first_occurrences), "suspect-lines"
            )
        )
        line_flags = line_flags.unionByName(
            near_duplicates.select("place.*", F.lit(True).alias("is_near"))
        )
    line_numbers = line_flags.groupBy(*ROW_KEY).agg(
        F.collect_list(F.when(~F.col("is_near"), F.col("number"))).alias("first"),
        F.collect_set(F.when(F.col("is_near"), F.col("number"))).alias("near"),
    )

    empty_array = F.array().cast("array<int>")
    df = docs.select(*row_key(), "text", F.struct("doc_id", *carry).alias("row")).join(
        line_numbers, ROW_KEY, "left"
    )
    df = with_columns_no_inline(
        df,
        lines=_lines(),
        kept=F.coalesce(F.array_except("first", "near"), empty_array),
    )
    lines = F.col("lines")
    df = with_columns_no_inline(
        df,
        blank=F.filter(
            places(F.size(lines)), lambda index: _trim_line(lines[index]) == ""
        ),
    )
    deduplicated_text = F.array_join(
        F.transform(
            F.sort_array(F.concat("kept", "blank")), lambda index: lines[index]
        ),
        "\n",
    )
    n_lines = (F.size(lines) - F.size("blank")).cast("bigint")
    return df.select(
        "row.doc_id",
        F.when(F.col("text").isNotNull(), deduplicated_text).alias("text"),
        *(F.col("row")[name].alias(name) for name in carry),
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_removed"),
        F.size(F.coalesce("near", empty_array)).cast("bigint").alias("n_near"),
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _line_position() -> Column:
    return F.struct(*ROW_KEY, "number").alias("place")


def _find_first_occurrences(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the first position (``place``) of each distinct line and the hashes of its ``halves``.

    Lines are grouped by 128 bits of hash to avoid shuffling their text.
    """
    lines = texts.select(
        *ROW_KEY,
        F.posexplode(F.transform(_lines(), _trim_line)).alias("number", "line"),
    )
    lines = lines.filter(F.col("line") != "").withColumn("chars", F.length("line"))
    # The shorter line of a pair determines the half width. Rounding usually makes the two possible widths equal.
    widths = [
        (F.floor((F.col("chars") - n_deleted) / (2 * _HALF_STEP)) * _HALF_STEP).cast(
            "int"
        )
        for n_deleted in (0, 1)
    ]
    half_hashes = F.array(
        *(
            F.xxhash64(side("line", width))
            for width in widths
            for side in (F.left, F.right)
        )
    )
    return (
        lines.select(
            _line_position(),
            F.xxhash64("line").alias("digest"),
            F.xxhash64("chars", "line").alias("second_digest"),
            F.when(F.col("chars") >= min_chars, F.array_distinct(half_hashes)).alias(
                "halves"
            ),
        )
        .groupBy("digest", "second_digest")
        .agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
        .select("place", "halves")
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return lookup_join(df, duplicate_keys, [key], "left_semi")


def _find_candidate_lines(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    candidates = _filter_duplicate_keys(
        first_occurrences.select("place.*", F.explode("halves").alias("half")), "half"
    )
    line_numbers = candidates.groupBy(*ROW_KEY).agg(
        F.collect_set("number").alias("numbers")
    )
    df = with_columns_no_inline(texts.join(line_numbers, ROW_KEY), lines=_lines())
    candidate_lines = F.transform(
        "numbers", lambda index: F.struct(index, _trim_line(F.col("lines")[index]))
    )
    return df.select(
        *ROW_KEY, F.inline(candidate_lines).alias("number", "line")
    ).select(_line_position(), "line")


def _split_into_blocks(lines: DataFrame) -> DataFrame:
    """Split each line into blocks, with and without an extra character to delete; ``frame`` hashes the rest of the line.

    Block width grows with the square root of the line length, keeping the cost of very long lines well below quadratic.
    """
    width, deleted = F.col("width"), F.col("deleted")
    prefix = F.left("line", F.col("start"))
    suffix = F.substr("line", F.col("start") + width + deleted + 1)
    return (
        lines.select("*", F.explode(F.lit([0, 1])).alias("deleted"))
        .withColumn("chars", F.length("line") - deleted)
        .withColumn(
            "width", F.greatest(F.sqrt("chars").cast("int"), F.lit(_MIN_BLOCK_CHARS))
        )
        .select("*", F.explode(F.sequence(F.lit(0), "chars", width)).alias("start"))
        .select(
            "place",
            "deleted",
            F.xxhash64("chars", "start", prefix, suffix).alias("frame"),
            "start",
            F.greatest(F.col("chars") - F.col("start") - width, F.lit(0)).alias("tail"),
            F.substr("line", F.col("start") + 1, width + deleted).alias("block"),
            F.least(width, F.col("chars") - F.col("start") + 1).alias("positions"),
        )
    )


def _generate_deletion_variants(blocks: DataFrame) -> DataFrame:
    """Return a hash key per position, for the line with that character deleted or, if ``deleted`` is 0, unchanged."""
    position = F.col("at")
    variant = F.concat(
        F.left("block", position), F.substr("block", position + F.col("deleted") + 1)
    )
    exploded = blocks.select("*", F.explode(places(F.col("positions"))).alias("at"))
    return exploded.select(
        "place",
        "start",
        "tail",
        F.xxhash64("frame", position, variant).alias("variant"),
    )


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the positions of the distinct ``lines`` that are one edit away from an earlier line."""
    variants = _generate_deletion_variants(
        materialize_to_scratch(
            _filter_duplicate_keys(_split_into_blocks(lines), "frame"), "suspect-blocks"
        )
    )
    earliest = variants.groupBy("variant").agg(
        F.min("place").alias("earlier"), F.count("*").alias("count")
    )
    matched = lookup_join(variants, earliest.filter("count > 1"), ["variant"], "inner")
    pairs = (
        matched.filter("earlier < place")
        .select("place", "earlier", "start", "tail")
        .distinct()
    )
    pairs = materialize_to_scratch(pairs, "line-pairs", digest_of=lines)
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("line").alias("earlier_line")
    )
    pairs_with_text = lookup_join(
        pairs.join(lines, "place"), earlier_lines, ["earlier"], "inner", probe=pairs
    )
    return pairs_with_text.filter(_within_one_edit("line", "earlier_line")).select(
        "place"
    )


def _within_one_edit(line: str, other_line: str) -> Column:
    """Check that two lines match before ``start`` and in their ``tail``, and differ by at most one edit in between.

    Spark's Levenshtein distance takes quadratic time even with a threshold, so it only runs on the differing block.
    """

    def extract_context(col_name: str) -> Column:
        return F.struct(
            F.left(col_name, "start").alias("before"),
            F.right(col_name, "tail").alias("after"),
        )

    def extract_block(col_name: str) -> Column:
        return F.substr(
            col_name,
            F.col("start") + 1,
            F.length(col_name) - F.col("start") - F.col("tail"),
        )

    return (extract_context(line) == extract_context(other_line)) & (
        F.levenshtein(extract_block(line), extract_block(other_line)) <= 1
    )
