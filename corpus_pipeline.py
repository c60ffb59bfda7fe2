"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All but the last return exactly the columns of ``documents``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import cli
from starloom.llm.corpus import read_benchmark, read_documents, tokenizer_path
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.jobs import PACKING_VOCABULARY
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.packing import pack_documents
from starloom.llm.quality_rules import drop_low_quality
from starloom.llm.shingle_sets import SimilarityConfig
from starloom.sources.published import publish
from starloom.sources.scratch import resolve_output_dir, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical of their language. Null and empty texts are too short."""
    return drop_low_quality(docs.select(*COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Drop documents that lose every line, unless they had none."""
    deduplicated_df = remove_repeated_lines(docs, carry=["lang", "source"]).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast("bigint")
    ).select(*COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilarityConfig(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs.select(*COLUMNS), read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2,048-token sequences, with token ids and a checksum. A null text is a single end token."""
    return pack_documents(docs, tokenizer_path(PACKING_VOCABULARY)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory.

    Each stage's output is written as Parquet to its own subdirectory of ``output_dir`` and read back by the next stage.
    """
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = publish(stage(spark, docs, sf_dir), output_root, name)
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
