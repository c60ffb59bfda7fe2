import re
from collections import Counter

import pytest

from starloom.llm import jobs
from starloom.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to the shop and meets {} there. How far has {} gone after another {} {} on the way back?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Mary", "Tom", 3, "miles")
SHORT_BENCHMARK_ITEM = "Which planet has the most moons?"


def create_benchmark_df(spark, *items):
    return create_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("block_windows", [1_000_000, 20])
def test_detects_copies_and_consistently_reparameterised_items(spark, block_windows):
    passages = {
        1: BENCHMARK_ITEM,
        2: BENCHMARK_ITEM.upper(),
        3: BENCHMARK_ITEM.lower().replace(" ", " \n").replace(".", ";"),
        4: QUESTION_TEMPLATE.format("Zoé", "12.5", "km", "Ben", "Zoé", "12.5", "km"),
        5: QUESTION_TEMPLATE.format(
            "Ann", "seven", "feet", "Tom", "Ann", "seven", "feet"
        ),
        6: QUESTION_TEMPLATE.format("Ann", 7, "km", "Ben", "Eve", 7, "km"),
        7: QUESTION_TEMPLATE.format("Ann", 7, "km", "Ann", "Ann", 7, "km"),
        8: QUESTION_TEMPLATE.format("Ann", 7, "km", "Ben", "Ann", 9, "km"),
        9: "walks 3 miles to the shop and",
        10: SHORT_BENCHMARK_ITEM,
        11: f"{SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}. {passage} {generate_text(-doc_id, 40)}")
        for doc_id, passage in passages.items()
    ]
    benchmark_df = create_benchmark_df(
        spark, (1, BENCHMARK_ITEM), (2, SHORT_BENCHMARK_ITEM), (3, "1 2 3 4 5 6 7 8 9")
    )
    actual = find_contamination(
        documents(spark, rows), benchmark_df, MatchRules(block_windows=block_windows)
    ).collect()
    assert len(actual) == len(rows)
    flagged = {
        row.doc_id: (row.n_items, row.item_id, row.coverage, row.reparameterised)
        for row in actual
        if row[1]
    }
    copy_match = (1, 1, 1.0, False)
    rewrite_match = (1, 1, 1.0, True)
    short_match = (1, 2, 1.0, False)
    multi_match = (2, 1, 1.0, False)
    assert flagged == {
        1: copy_match,
        2: copy_match,
        3: copy_match,
        4: rewrite_match,
        5: rewrite_match,
        10: short_match,
        11: multi_match,
    }


def test_partial_match_requires_at_least_ten_tokens(spark):
    words = generate_text(1, 60).split()
    rows = [
        (num_tokens, f"start {' '.join(words[20 : 20 + num_tokens])} end")
        for num_tokens in (9, 10)
    ]
    actual = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, (1, " ".join(words)))
    ).collect()
    assert {row.doc_id: row.matched_tokens for row in actual} == {9: 0, 10: 10}


def test_edge_case_rows(spark):
    contaminated_rows = [
        (1, f"{generate_text(1, 30_000)} {BENCHMARK_ITEM}"),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1051, BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = create_benchmark_df(
        spark,
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (None, SHORT_BENCHMARK_ITEM),
        (8, None),
        (9, ""),
    )
    actual = find_contamination(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.n_items, row.item_id) for row in actual) == Counter(
        [(doc_id, 0, None) for doc_id, _ in make_edge_case_rows()]
        + [(doc_id, 2, 5) for doc_id, _ in contaminated_rows]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(make_edge_case_rows())


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, (1, BENCHMARK_ITEM))
        ).count()
        == 0
    )
    assert (
        not find_contamination(
            documents(spark, [(1, BENCHMARK_ITEM)]), create_benchmark_df(spark)
        )
        .first()
        .contaminated
    )


def test_job_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        flagged_ids
        == {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
