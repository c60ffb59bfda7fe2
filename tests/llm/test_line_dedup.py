import random
from collections import Counter
from os.path import commonprefix

import pytest

from starloom.llm import jobs
from starloom.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def is_within_one_edit(a, b):
    common_affix_length = len(commonprefix([a, b])) + len(
        commonprefix([a[::-1], b[::-1]])
    )
    return common_affix_length >= max(len(a), len(b)) - 1


def brute_force_line_dedup(rows, min_chars=20):
    seen_by_length = {}
    for doc_id, text in sorted(rows):
        output_lines, counts = [], Counter()
        for line in text.split("\n"):
            stripped = line.strip(" \t\v\f\r")
            length = len(stripped)
            candidate_lengths = [
                n
                for n in (length - 1, length, length + 1)
                if min(n, length) >= min_chars
            ]
            candidates = [
                candidate
                for n in candidate_lengths
                for candidate in seen_by_length.get(n, ())
            ]
            is_exact_duplicate = stripped in seen_by_length.get(length, ())
            is_near_duplicate = not is_exact_duplicate and any(
                is_within_one_edit(stripped, candidate) for candidate in candidates
            )
            if stripped:
                seen_by_length.setdefault(length, set()).add(stripped)
                counts.update(
                    lines=1,
                    removed=is_exact_duplicate or is_near_duplicate,
                    near=is_near_duplicate,
                )
            if not stripped or not (is_exact_duplicate or is_near_duplicate):
                output_lines.append(line)
        yield doc_id, "\n".join(output_lines), counts["lines"], counts[
            "removed"
        ], counts["near"]


def test_keeps_first_occurrence_of_each_line(spark):
    line = "Subscribe to our newsletter today"
    rows = [
        (2, f"{line}!\n\n  {line}\r\nChapter 2\n{line.replace('our', 'the')}"),
        (1, f"Chapter 1\n{line}\n{line}"),
    ]
    actual = sorted(map(tuple, remove_repeated_lines(documents(spark, rows)).collect()))
    assert actual == [
        (1, f"Chapter 1\n{line}", 3, 1, 0),
        (2, "\nChapter 2\nSubscribe to the newsletter today", 4, 2, 1),
    ]
    exact_dedup_rows = remove_repeated_lines(
        documents(spark, rows), max_edits=0
    ).collect()
    assert [(row.n_removed, row.n_near) for row in exact_dedup_rows] == [(1, 0), (1, 0)]


@pytest.mark.parametrize("min_chars", [1, 20])
def test_edits_at_any_position_match_brute_force(spark, no_broadcasts, min_chars):
    rng = random.Random(min_chars)
    lines = [
        "".join(rng.choices("abé😀", k=length))
        for length in [*range(1, 70), 255, 256, 257, 288, 289, 1000]
    ]
    for _ in range(900):
        line = rng.choice(lines)
        pos = rng.choice([0, len(line) // 2, len(line), rng.randrange(len(line) + 1)])
        lines.append(
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randrange(2) :]
        )
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    actual = remove_repeated_lines(
        documents(spark, rows), min_chars=min_chars
    ).collect()
    assert sorted(map(tuple, actual)) == list(brute_force_line_dedup(rows, min_chars))
    assert sum(row.n_near for row in actual) > 200


def test_edge_case_rows(spark):
    long_line = generate_text(5, 15_000)
    rows = [
        *make_edge_case_rows(),
        (1, long_line),
        (2, f"{long_line[:50_000]}#{long_line[50_000:]}"),
        (None, "x"),
    ]
    actual = remove_repeated_lines(
        documents(spark, rows), carry=["lang", "kept"]
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [*rows[:-2], (2, ""), (None, "")]
    )
    assert {(row.lang, row.kept) for row in actual} == {("en", "extra")}


def test_null_id_rows_remain_distinct_on_32_bit_hash_collision(spark):
    docs_df = documents(
        spark, [(1, "line 85741"), (None, "line 85741"), (None, "line 218835")]
    )
    assert docs_df.selectExpr("hash(text)").distinct().count() == 1
    actual = Counter(
        (row.doc_id, row.text)
        for row in remove_repeated_lines(docs_df, max_edits=0).collect()
    )
    assert actual == Counter([(1, "line 85741"), (None, ""), (None, "line 218835")])


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    actual = sorted(map(tuple, jobs.deduplicated_lines(spark, sample_dir).collect()))
    assert actual == list(
        brute_force_line_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
