"""Shared training utilities: size-limited sampling of labelled documents, and gradient descent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import text_or_empty


@dataclass(frozen=True)
class SampleLimits:
    """Limits the training sample to ``documents`` untruncated labelled texts of at most ``document_bytes`` each.

    Documents are sampled by a hash of their id. The limits apply only to training; texts of any length are scored.
    """

    documents: int = 8000
    document_bytes: int = 32 * 1024


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and invalid values and resolving conflicts to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a sample of ``text`` and ``label`` to the driver, in an order that does not depend on partitioning."""
    sample_key = F.xxhash64("doc_id")
    sampled_labels = clean_labels(labels).orderBy(sample_key).limit(limits.documents)
    texts = docs.select("doc_id", text_or_empty()).filter(
        F.octet_length("text") <= limits.document_bytes
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .orderBy(sample_key, "text")
        .limit(limits.documents)
    )
    return sample.select("text", "label").toArrow()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameter arrays in place, each with its own learning rate."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rates: Sequence[float]
    ):
        self._parts = [
            (param, lr, *np.zeros((2, *param.shape)))
            for param, lr in zip(parameters, learning_rates)
        ]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], pace: float = 1.0) -> None:
        """Take one optimization step, scaling all learning rates by ``pace``."""
        self._steps += 1
        for (param, lr, first_moment, second_moment), gradient in zip(
            self._parts, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            param -= pace * lr * first_moment / (1 - 0.9**self._steps) / denominator
