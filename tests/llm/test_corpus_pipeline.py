import runpy
import sys
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.corpus import BENCHMARK_SCHEMA, tokenizer_path
from starloom.llm.jobs import PACKING_VOCABULARY
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import create_df

BENCHMARK_ITEM = generate_text(700, 30)
FOOTER = "Follow us for more of the same"


def create_corpus_df(spark, rows):
    return documents(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_drops_expected_documents_per_stage_and_packs_the_rest(
    spark, data_dir, output_dir
):
    clean_texts = {doc_id: generate_text(doc_id, 300, 150) for doc_id in range(20)}
    # Low-quality text, an exact duplicate, a near duplicate (one extra word per line), a benchmark leak and a repeated footer.
    injected_texts = {
        20: generate_text(20, 300).upper(),
        21: clean_texts[1],
        22: "\n".join(f"{line} again" for line in clean_texts[2].split("\n")),
        23: f"{generate_text(23, 200)} {BENCHMARK_ITEM}",
        3: f"{clean_texts[3]}\n{FOOTER}",
        4: f"{clean_texts[4]}\n{FOOTER}!",
    }
    create_corpus_df(
        spark, [*(clean_texts | injected_texts).items(), (24, None)]
    ).write.parquet(f"{data_dir}/documents.parquet")
    chunks = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    remaining_ids = set(range(25))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 24}, {21}, {22}, {23}]
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{output_dir}/{name}"),
            remaining_ids - removed_ids,
        )
        assert stage_df.columns == corpus_pipeline.COLUMNS
        assert sorted(
            row.doc_id for row in stage_df.filter("n_chars = length(text)").collect()
        ) == sorted(remaining_ids)

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
    for doc_id, text in (clean_texts | {3: injected_texts[3]}).items():
        doc_chunks = sorted(
            (chunk.start, chunk.ids) for chunk in chunks if chunk.doc_id == doc_id
        )
        assert np.frombuffer(
            b"".join(ids for _, ids in doc_chunks), "<u4"
        ).tolist() == [*tokenizer.encode(text).ids, 1]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_every_stage_handles_edge_case_rows(spark, data_dir, name, stage):
    result_df = stage(spark, create_corpus_df(spark, make_edge_case_rows()), data_dir)
    id_counts = Counter(
        row.doc_id
        for row in (
            result_df.filter("start = 0") if name == "packing" else result_df
        ).collect()
    )
    long_doc_id_counts = Counter([1004, 1050, 1050, 1051, 1051, None])
    assert id_counts == (
        long_doc_id_counts
        if name == "quality_rules"
        else Counter(doc_id for doc_id, _ in make_edge_case_rows())
    )
    assert name == "packing" or result_df.columns == corpus_pipeline.COLUMNS


def test_empty_input(spark, data_dir):
    create_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_cli_help_lists_job_options(monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["starloom.llm", "token_counts", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("starloom.llm", run_name="__main__")
    assert "--tokenizer-dir" in capsys.readouterr().out
