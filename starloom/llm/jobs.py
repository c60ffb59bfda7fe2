"""Jobs that run each corpus operator with production settings on the full ``documents`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    held_out,
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_path,
)
from starloom.llm.decontamination import find_contamination
from starloom.llm.jaccard_join import cluster_near_duplicates
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.lm_scoring import score_documents
from starloom.llm.packing import pack_documents
from starloom.llm.quality_classifier import score_quality
from starloom.llm.quality_rules import evaluate_quality
from starloom.llm.shingle_sets import SimilarityConfig
from starloom.llm.suffix_dedup import remove_repeated_passages
from starloom.llm.token_counts import count_tokens, read_piece_scores
from starloom.llm.toxicity import score_toxicity

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
LANGUAGE_MODEL_FOLDS = 10
CLASSIFIER_FOLDS = 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document removal counts and a hash of what remains."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_documents(spark, data_dir),
        tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer with a 32,000-piece vocabulary."""
    piece_scores = read_piece_scores(tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), piece_scores)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, either verbatim or with different numbers, names or units."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    similarity = SimilarityConfig(shingle_words=4, percent=85)
    return cluster_near_duplicates(
        read_documents(spark, data_dir), similarity, count_links=count_links
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ from it by one character."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition, divergence from typical text in its language, and filter decision."""
    return evaluate_quality(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context-mixing and unigram models trained on 90% of the corpus."""
    return score_documents(
        read_documents(spark, data_dir), held_out(LANGUAGE_MODEL_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of ``labels`` and return each document's toxicity probability and per-language threshold."""
    scores = score_toxicity(
        read_documents(spark, data_dir), _read_training_labels(spark, data_dir, "toxic")
    )
    return scores.select(*_prediction_columns(from_score=0.5), "threshold", "flagged")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of ``labels`` and return each document's quality score and number of low-quality lines."""
    scores = score_quality(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )
    bad_lines = F.filter("line_scores", lambda score: score < 0.5)
    line_counts = F.size("line_scores").alias("n_lines"), F.size(bad_lines).alias(
        "n_bad_lines"
    )
    return scores.select(*_prediction_columns(from_score=0.3), *line_counts)


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    training_labels = read_labels(spark, data_dir).filter(~held_out(CLASSIFIER_FOLDS))
    return training_labels.select("doc_id", F.col(column).alias("label"))


def _prediction_columns(from_score: float) -> list[Column | str]:
    predicted = (F.col("score") >= from_score).cast("int").alias("predicted")
    return ["doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", predicted]
