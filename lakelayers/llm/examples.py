"""Size-limited samples of labelled documents for training the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.names import column
from lakelayers.llm.tasks import valid_utf8_column


def clean_labels(labels: DataFrame, label: str, doc_id: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Null labels and ids are dropped, and conflicts resolve to true."""
    valid_labels = labels.select(
        column(doc_id).alias("doc_id"), column(label).cast("boolean").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int, doc_id: str, text: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_per_class`` ids per class of ``clean_labels`` output.

    Ids are selected by hash, so the sample is deterministic. The size limit allows it to be broadcast,
    which avoids shuffling the documents.
    """
    positive, negative = (
        labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for value in (True, False)
    )
    texts = docs.select(
        column(doc_id).alias("doc_id"), valid_utf8_column(text).alias("text")
    )
    return texts.join(F.broadcast(positive.union(negative)), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
