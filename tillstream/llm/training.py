"""Shared training utilities for the classifiers: bounded sampling and score calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)

from tillstream.llm.corpus import text_or_empty
from tillstream.storage.workspace import Workspace

NUM_FOLDS = 4


@dataclass(frozen=True)
class SampleLimits:
    """Maximum ``rows`` and ``text_bytes`` in a training sample, split equally across classes.

    Texts are never truncated, so the last one in each class may exceed that class's byte budget.
    """

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model over a small number of features."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, features: Sequence[Column]) -> Column:
        logit = sum(
            (f * slope for f, slope in zip(features, self.slopes)), lit(self.intercept)
        )
        return 1 / (1 + exp(-logit))

    def refitted(
        self, sample: DataFrame, features: Sequence[Column], pull: float
    ) -> "Logistic":
        """Fit a new model to a sample from ``sample_labelled_documents``, with this one as prior.

        ``pull`` is the strength of the L2 regularization towards the prior. It keeps the
        coefficients finite when the classes are separable, and stable when data is scarce.
        """
        rows = sorted(sample.select("label", "weight", lit(1.0), *features).collect())
        if not rows:
            return self
        data = np.array(rows, float)
        labels = data[:, 0]
        weights = data[:, 1] / data[:, 1].mean()
        inputs = data[:, 2:]
        prior = np.array([self.intercept, *self.slopes], float)

        def loss(theta: np.ndarray) -> float:
            logits = inputs @ theta
            log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
            return log_loss + pull * np.sum((theta - prior) ** 2) / 2

        theta = prior
        for _ in range(100):
            probs = (1 + np.tanh(inputs @ theta / 2)) / 2
            gradient = inputs.T @ (weights * (probs - labels)) + pull * (theta - prior)
            hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs
            step = np.linalg.solve(hessian + pull * np.eye(len(theta)), gradient)
            while loss(theta - step) > loss(theta):
                step /= 2
            theta = theta - step
            if np.abs(step).max() < 1e-7:
                break
        return Logistic(float(theta[0]), tuple(theta[1:].tolist()))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits, workspace: Workspace
) -> DataFrame:
    """Return a deterministic sample with ``doc_id``, ``text``, ``label``, ``fold`` and ``weight``.

    The sample is stratified by label. ``labels`` gives the ``label`` of each ``doc_id`` eligible
    for training. Null ids, labels and texts are dropped, as are empty texts and duplicate rows.
    ``weight`` is the number of labelled documents a row represents. Identical texts share a ``fold``.
    """
    valid_labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    class_counts = dict(
        valid_labels.groupBy("label").count().limit(limits.rows + 1).collect()
    )
    if len(class_counts) > limits.rows:
        raise ValueError(f"a sample of {limits.rows} rows cannot hold all the classes")
    num_classes = max(len(class_counts), 1)
    rows_per_class = limits.rows // num_classes
    bytes_per_class = limits.text_bytes // num_classes
    class_size = coalesce(
        *(when(col("label") == label, count) for label, count in class_counts.items()),
        lit(0),
    )

    # Downsample each class by hash to just over its quota before the shuffle.
    uniform_hash = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    sampling_window = Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    sampled_ids = (
        valid_labels.filter(uniform_hash * class_size < 1.25 * rows_per_class + 50)
        .distinct()
        .withColumn("turn", row_number().over(sampling_window))
        .filter(col("turn") <= rows_per_class)
    )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = workspace.stage(
        texts.join(broadcast(sampled_ids), "doc_id")
        .filter("text != ''")
        .withColumns({"text": make_valid_utf8("text"), "text_hash": xxhash64("text")})
        .distinct()
    )

    join_keys = ["label", "turn", "text_hash"]
    running_window = Window.partitionBy("label").orderBy("turn", "text_hash")
    bytes_before = F.sum("bytes").over(running_window) - col("bytes")
    within_limits = (
        texts.select(*join_keys, octet_length("text").alias("bytes"))
        .withColumn(
            "fits",
            (bytes_before < bytes_per_class)
            & (rank().over(running_window) <= rows_per_class),
        )
        .filter("fits")
        .select(
            *join_keys,
            (class_size / F.count("*").over(Window.partitionBy("label"))).alias(
                "weight"
            ),
        )
    )
    fold = pmod("text_hash", lit(NUM_FOLDS)).alias("fold")
    sample = texts.join(broadcast(within_limits), join_keys).select(
        "doc_id", "text", "label", fold, "weight"
    )
    return workspace.stage(sample)
