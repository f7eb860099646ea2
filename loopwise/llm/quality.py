"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad click prediction: a
view from the trenches", 2013). Training runs in parallel on shards of the examples, whose states are
averaged after every epoch. A text's score is one sparse dot product, so scoring needs no shuffle.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.llm.arrays import (
    count_items_by_row,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from loopwise.llm.documents import sample_training_documents
from loopwise.llm.texts import (
    build_byte_class_table,
    iter_batch_slices,
    hash_shingles,
    split_words,
    make_text_udf,
)
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import scratch

MIN_SCORE = 0.7

_FEATURE_BITS = 18
_BIAS_INDEX = 2**_FEATURE_BITS
_EXAMPLES_PER_SHARD = 1_250
_PASSES_PER_EPOCH = 4
# Line breaks and runs of punctuation count as tokens, since they are often the only signal of low quality.
_TOKENS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\n", rb"\S")
_SHAPES = np.frombuffer(
    build_byte_class_table(
        rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]", rb"[.,]", rb"\n", rb"\S"
    ),
    np.uint8,
)
_REPEATED_WORD_FEATURE = 64


class FtrlParams(NamedTuple):
    """FTRL hyperparameters: the learning rate `alpha / (beta + sqrt(sum of squared gradients))` and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Compute the weights from the FTRL linear and squared-gradient accumulators."""
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained model: one weight per hashed feature plus a bias (2 MB in total), and the number of training examples."""

    weights: np.ndarray
    examples: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is of good quality. Null and empty texts are scored on the bias alone."""
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features, values = _extract_features(texts)
            return pa.array(
                _sigmoid(
                    np.bincount(rows, weights[features] * values, len(texts))
                    + weights[_BIAS_INDEX]
                )
            )

        return make_text_udf(score_batch, "double")(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    epochs: int = 3,
    params: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on at most `sample_size` documents whose `quality` in `labels` is 0 or 1.

    Other labels and null ids are ignored, and duplicate rows count once. The model does not depend
    on how the inputs are partitioned. With no training examples, it scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
    )
    labelled_ids = (
        Lookup(valid_labels, ["doc_id"])
        .onto(docs.select("doc_id"))
        .withColumn("stratum", F.lit("all"))
    )
    state = np.zeros((2, _BIAS_INDEX + 1))
    with scratch(docs.sparkSession) as persist:
        examples = persist(sample_training_documents(docs, labelled_ids, sample_size))
        num_examples = examples.count()
        for _ in range(epochs if num_examples else 0):
            state = _train_epoch(
                examples, math.ceil(num_examples / _EXAMPLES_PER_SHARD), state, params
            )
    return QualityModel(params.weights(*state), num_examples)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least `min_score`, else 0), replacing columns with those names."""
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, or all rows if the model had no training examples."""
    return docs.filter(model.score() >= min_score) if model.examples else docs


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised vectors of unigrams, bigrams and word-shape bigrams in COO format (rows, features, values)."""
    words = split_words(texts, _TOKENS)
    word_rows = lengths_to_row_indices(words.counts)
    # Word shapes let capitalisation and word-repetition patterns generalise to words not seen in training.
    shapes = (_SHAPES[words.first_bytes] << 3 | _SHAPES[words.last_bytes]).astype(
        np.uint64
    )
    shapes[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ] = _REPEATED_WORD_FEATURE
    ngrams = [
        (word_rows, words.hashes),
        hash_shingles(words.hashes, words.counts, 2),
        hash_shingles(mix64(shapes), words.counts, 2),
    ]
    rows, hashes = map(np.concatenate, zip(*ngrams, strict=True))
    bags = count_items_by_row(rows, hashes >> (64 - _FEATURE_BITS))
    return bags.rows, bags.items, np.sqrt(bags.counts / np.bincount(rows)[bags.rows])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_epoch(
    examples: DataFrame, num_shards: int, state: np.ndarray, params: FtrlParams
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        updated_state = _fit_ftrl(
            shard["text"].combine_chunks(), shard["label"].to_numpy(), state, params
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "state": [updated_state.astype(np.float32).tobytes()],
            }
        )

    shard_states = (
        examples.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    return np.mean(
        [np.frombuffer(row.state, np.float32) for row in sorted(shard_states)], 0, float
    ).reshape(state.shape)


def _fit_ftrl(
    texts: pa.Array, labels: np.ndarray, state: np.ndarray, params: FtrlParams
) -> np.ndarray:
    vectors = []
    for batch_slice in iter_batch_slices(texts):
        rows, features, values = _extract_features(texts[batch_slice])
        split_points = lengths_to_offsets(
            np.bincount(rows, minlength=batch_slice.stop - batch_slice.start)
        )[1:-1]
        for feature_indices, feature_values in zip(
            np.split(features, split_points),
            np.split(values, split_points),
            strict=True,
        ):
            vectors.append(
                (
                    np.append(feature_indices, _BIAS_INDEX),
                    np.append(feature_values, 1.0),
                )
            )

    linear_acc, squared_acc = state = state.copy()
    rng = np.random.default_rng(0)
    for _ in range(_PASSES_PER_EPOCH):
        for example_idx in rng.permutation(len(vectors)):
            feature_indices, feature_values = vectors[example_idx]
            old_squared = squared_acc[feature_indices]
            weights = params.weights(linear_acc[feature_indices], old_squared)
            gradient = (
                _sigmoid(weights @ feature_values) - labels[example_idx]
            ) * feature_values
            squared_acc[feature_indices] = new_squared = old_squared + gradient**2
            linear_acc[feature_indices] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / params.alpha * weights
            )
    return state
