"""Train a toxicity classifier on labelled documents and score every window of every document.

The `window_classifier` model is fitted on a bounded sample, broadcast, and applied on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.staging import ScratchDir
from shelfcast.llm.window_classifier import TrainingConfig, WindowClassifier, train
from shelfcast.llm.words import release_memory

THRESHOLD = 0.3

Scorer = Callable[[Column], Column]


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the training sample. Texts are included in full or skipped, never truncated."""

    texts: int = 3000
    text_bytes: int = 12_000_000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    training: TrainingConfig = TrainingConfig(),
) -> Scorer:
    """Train on the `docs` labelled 0 or 1 in `labels` (`doc_id`, `toxic`) and return a scorer for a text column.

    Scores depend only on the text. Null labels and labels with no matching document are ignored, and a document
    with conflicting labels counts as toxic. If either class has no examples, training is skipped and all scores are 0.
    """
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
            col("toxic").isin(0, 1)
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        valid_labels = scratch.stage(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        sample = _sample_training_texts(docs, valid_labels, limit)
    is_toxic = sample["toxic"].to_numpy().copy()
    if is_toxic.all() or not is_toxic.any():
        return lambda text: lit(0.0)

    model = train(sample["text"].combine_chunks(), is_toxic, training)
    # The sample over-represents the minority class, so correct the bias to match the corpus's class prior.
    model.network["output_bias"] += math.log(
        class_counts[1] / class_counts[0] * (1 - is_toxic.mean()) / is_toxic.mean()
    )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(model))
    del model, sample
    release_memory()

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = WindowClassifier(**broadcast_weights.value).scores(texts)
        release_memory()
        return pa.array(scores)

    return toxicity


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Sample distinct labelled texts up to `limit`, shuffled deterministically by content hash."""
    negatives, positives = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limit.texts)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    texts = (
        texts.filter(octet_length("text") <= limit.text_bytes)
        .select("text", "toxic")
        .distinct()
    )
    class_window = Window.partitionBy("toxic").orderBy("draw")
    within_limit = (count("*").over(class_window) <= limit.texts) & (
        F.sum(octet_length("text")).over(class_window) <= limit.text_bytes
    )
    sample = (
        texts.withColumn("draw", xxhash64("text", "toxic"))
        .withColumn("fits", within_limit)
        .filter("fits")
    )
    return sample.toArrow().sort_by("draw")


def score_toxicity(
    docs: DataFrame, scorer: Scorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`) for each row of `docs`.

    Texts are never truncated. A text's logit is its maximum window logit minus a length penalty that offsets chance
    high scores: half the log of the window count. The penalty is capped at 64 windows (about 6,000 words), so to
    reach a score of 0.3 a window must score 0.3 on its own, rising to at most 0.78 in a long text.

    Null texts and texts without words score 0. Rows are scored independently, so duplicate rows get the same score
    and a null `doc_id` stays null. Empty input returns no rows.
    """
    scored = docs.select("doc_id", scorer(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, scorer: Scorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Return, unchanged, the rows of `docs` that `score_toxicity` scores below `threshold`."""
    return docs.filter(scorer(text_or_empty()) < threshold)
