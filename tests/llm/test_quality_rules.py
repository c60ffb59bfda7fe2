import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.quality_rules import (
    find_common_words,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.support import (
    COMMON_WORDS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reverse_words(text):
    """Simulate a second language by reversing each word and appending "q"."""
    return " ".join(f"{word[::-1]}q" for word in text.split())


def test_jensen_shannon_distance_matches_known_values(spark):
    histogram_pairs = [
        ([1, 1], [3, 3]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
    ]
    distances = (
        spark.range(1)
        .select(
            *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in histogram_pairs)
        )
        .first()
    )
    assert list(distances) == [
        0.0,
        1.0,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_rejects_low_quality_text_and_keeps_prose_in_each_language(spark):
    rows = [(doc_id, generate_text(doc_id, 200), "en") for doc_id in range(30)]
    rows += [
        (doc_id, reverse_words(generate_text(doc_id, 200)), "xx")
        for doc_id in range(30, 50)
    ]
    rows += [
        (50, reverse_words(generate_text(50, 200)), None),
        (51, generate_text(51, 200)[::-1], "rare"),
    ]
    # Low-quality samples: all caps, excessive symbols, wrong language, and no common words.
    low_quality_texts = [
        generate_text(60, 200).upper(),
        generate_text(61, 200).replace(" ", "### "),
        reverse_words(generate_text(62, 200)),
    ]
    low_quality_texts.append(
        " ".join(
            word for word in generate_text(63, 300).split() if word not in COMMON_WORDS
        )
    )
    docs_df = documents(
        spark,
        rows
        + [
            (doc_id, text, "en")
            for doc_id, text in enumerate(low_quality_texts, start=60)
        ],
    )

    assert set(find_common_words(docs_df)) == {"en", "xx"}
    results_by_id = {row.doc_id: row for row in evaluate_quality(docs_df).collect()}
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {
        60,
        61,
        62,
        63,
    }
    assert not any(row.base_failed for row in results_by_id.values())
    assert (
        results_by_id[50].language,
        results_by_id[51].language,
        results_by_id[51].word_distance,
    ) == ("xx", "en", None)


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c a b c d\n\n \na b\na b\n \n<#>"),
        (2, "a a a a"),
        (3, "a b\x1cc"),
    ]
    rows += [(doc_id, generate_text(doc_id, 300)) for doc_id in range(10, 40)]
    docs_df = documents(spark, rows)
    results = evaluate_quality(docs_df).collect()
    assert Counter(row[:7] for row in results) == Counter(
        compute_base_metrics(*row) for row in rows
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in results if row.kept
    )


def test_falls_back_to_base_rules_without_reference_distribution(spark):
    results = evaluate_quality(
        documents(spark, [(1, generate_text(1, 50)), (2, generate_text(2, 49))])
    ).collect()
    assert {(row.doc_id, row.kept, row.word_distance) for row in results} == {
        (1, True, None),
        (2, False, None),
    }


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_job_matches_reference_metrics_and_agrees_with_labels(spark, sample_dir):
    results = jobs.quality_verdicts(spark, sample_dir).collect()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert {row[:7] for row in results} == {compute_base_metrics(*row) for row in rows}
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in results
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
