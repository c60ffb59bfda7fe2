import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.llm import jobs
from starloom.llm.components import connected_components
from starloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from starloom.llm.shingle_sets import SimilarityConfig
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import create_df


def label_connected_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {vertex: min(members) for vertex, members in components.items()}


def brute_force_duplicate_classes(rows, similarity, count_links=False):
    def build_shingles(text):
        words = split_words(ascii_lower(text))
        width = similarity.shingle_words
        return {
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, min(len(words), 1)))
        }

    def meets_jaccard_threshold(a, b):
        passes_size_filter = a and 100 * min(
            len(a), len(b)
        ) >= similarity.percent * max(len(a), len(b))
        return passes_size_filter and 100 * (
            overlap := len(a & b)
        ) >= similarity.percent * (len(a) + len(b) - overlap)

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    indices_with_id = [
        idx for idx, (doc_id, _) in enumerate(shingle_sets) if doc_id is not None
    ]
    pairs = [
        (i, j)
        for i, j in combinations(indices_with_id, 2)
        if meets_jaccard_threshold(shingle_sets[i][1], shingle_sets[j][1])
    ]
    labels = label_connected_components(
        [doc_id for doc_id, _ in rows],
        [(shingle_sets[i][0], shingle_sets[j][0]) for i, j in pairs],
    )
    results = [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    ]
    n_links = Counter(idx for pair in pairs for idx in pair)
    return Counter(
        (*result, n_links[idx]) if count_links else result
        for idx, result in enumerate(results)
    )


def collect_duplicate_classes(spark, rows, similarity, **options):
    return Counter(
        map(
            tuple,
            cluster_near_duplicates(
                documents(spark, rows), similarity, **options
            ).collect(),
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def test_similarity_threshold_is_exact_for_every_set_size(spark):
    rows = []
    for size in range(1, 260):
        words = [f"s{size}w{i}" for i in range(size)]
        min_overlap = -(-85 * size // 100)
        rows += [
            (3 * size, " ".join(words)),
            (3 * size + 1, " ".join(words[:min_overlap]).upper()),
        ]
        rows.append((3 * size + 2, " ".join(words[size - min_overlap + 1 :])))
    actual = collect_duplicate_classes(spark, rows, SimilarityConfig(1, 85))
    assert actual == brute_force_duplicate_classes(rows, SimilarityConfig(1, 85))
    assert all(
        component == doc_id - 1 for doc_id, _, component in actual if doc_id % 3 == 1
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(5, 80), SimilarityConfig(2, 50)],
)
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, no_broadcasts, similarity
):
    rng = random.Random(similarity.percent)
    texts = [
        apply_random_edits(rng, generate_text(0, 150), rng.randrange(9))
        for _ in range(250)
    ] + [generate_text(0, 150)] * 40
    texts += [
        f"{generate_text(1, 100)} {generate_text(100 + i, rng.randrange(5, 80))}"
        for i in range(120)
    ]
    for length in (3, 12, 40, 120):
        texts.append(generate_text(length, length))
        for _ in range(25):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-50))
    assert collect_duplicate_classes(
        spark, rows, similarity, cell_shingles=4000
    ) == brute_force_duplicate_classes(rows, similarity)
    with_link_counts = collect_duplicate_classes(
        spark, rows, similarity, cell_shingles=4000, count_links=True
    )
    assert with_link_counts == brute_force_duplicate_classes(
        rows, similarity, count_links=True
    )


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows += [
        (1, f"{rows[4][1]} more"),
        (2, ""),
        (3, "X"),
        (4, generate_text(903, 70)),
        (2000, generate_text(904, 70)),
    ]
    rows += [(5, generate_text(905, 90)), (6, "É"), (7, "é")]
    assert collect_duplicate_classes(
        spark, rows, SimilarityConfig()
    ) == brute_force_duplicate_classes(rows, SimilarityConfig())
    assert collect_duplicate_classes(
        spark, rows, SimilarityConfig(), count_links=True
    ) == brute_force_duplicate_classes(rows, SimilarityConfig(), count_links=True)
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {doc_id for doc_id, _ in rows} - {
        row.doc_id for row in deduplicated_df.collect()
    } == {1003, 1004, 1051, 2000}


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input(spark, count_links):
    assert (
        cluster_near_duplicates(documents(spark, []), count_links=count_links).count()
        == 0
    )


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(200)]
    actual = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), edges_per_task=100
    ).collect()
    labels = label_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_classes(
        read_table_rows(sample_dir, "documents", "doc_id", "text"),
        SimilarityConfig(4, 85),
    )
    assert (
        Counter(map(tuple, jobs.near_duplicates(spark, sample_dir).collect()))
        == expected
    )
