"""A document quality classifier using an SVM with naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count ratio
between good and bad documents, and a linear model with hinge loss is fitted to the scaled vectors by
dual coordinate descent (Hsieh et al. 2008).

Every labelled text is used. Spark counts the n-grams; the examples are hash-partitioned into shards of
bounded size, each shard is fitted in its own task, and the weights are averaged. A fifth of the texts is
held out from both steps to calibrate margins into probabilities. The model size is fixed by
``feature_bits``, and scoring is a narrow transformation.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.packing import pack, unpack
from hearthledger.llm.tasks import (
    TEXT_BYTES,
    split_text_blocks,
    apply_row_udf,
    iter_records,
    mix_hash,
)
from hearthledger.sources.scratch import staged_briefly

MIN_QUALITY_SCORE = 0.7
FEATURE_BITS = 19
NGRAMS_PER_SHARD = 4_000_000

_MIN_DOCUMENTS = 3
_SMOOTHING = 1.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Map each byte to its character shape: uppercase letter, other letter or digit. Other bytes are unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-feature log-count ratios and weights, calibration coefficients and training set size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 0.0
    intercept: float = 0.0
    examples: int = 0

    def margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _scale_features(self.ratios, features))
            + self.bias
        )

    def probability(self, text: bytes) -> float:
        margin = self.margin(ngram_features(text, len(self.ratios).bit_length() - 1))
        return float(_sigmoid(self.slope * margin + self.intercept))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that ``text`` is of good quality.

    The score depends only on the text. Null texts are treated as empty, and long texts are not truncated.
    All rows are preserved, duplicate rows get the same score, and empty input produces an empty result.
    """
    return docs.withColumn("score", _score_column(model))


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with all columns unchanged.

    If the model had no training examples, all rows are returned.
    """
    return docs.filter(_score_column(model) >= min_score) if model.examples else docs


def _score_column(model: QualityModel) -> Column:
    return apply_row_udf(model.probability, "double", TEXT_BYTES)


def fit_quality_model(
    labelled_docs: DataFrame,
    cost: float = 4.0,
    feature_bits: int = FEATURE_BITS,
    ngrams_per_lot: int = NGRAMS_PER_SHARD,
) -> QualityModel:
    """Train a model on ``text`` and ``label`` (1 for good, 0 for bad), ignoring rows with any other label.

    Texts are deduplicated by majority vote on the label, with ties dropped, so no group of duplicates
    dominates. With no examples, every text scores 0.5. The model is independent of row order and
    partitioning.

    :param cost: weight of the hinge loss relative to the regulariser.
    :param ngrams_per_lot: approximate maximum number of n-grams in the training shard that one task fits.
    """
    features = apply_row_udf(
        partial(_pack_features, bits=feature_bits),
        "struct<size: int, gaps: binary>",
        TEXT_BYTES,
    )
    label_votes = (
        labelled_docs.filter("label IN (0, 1)")
        .select(
            "label",
            features.alias("features"),
            *aliased_columns(text_hash=f"xxhash64({TEXT_BYTES})"),
        )
        .groupBy("text_hash")
        .agg(*aliased_columns(mean="avg(label)", features="first(features)"))
    )
    deduplicated = label_votes.filter("mean != 0.5").select(
        "text_hash", "features.*", *aliased_columns(label="int(mean > 0.5)")
    )
    with staged_briefly(deduplicated, labelled_docs.sparkSession) as examples:
        train_set = examples.filter("pmod(text_hash, 5) != 0")
        calibration_set = examples.filter("pmod(text_hash, 5) = 0")
        num_bad, num_good, num_ngrams = train_set.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)", "sum(size + 1)"
        ).first()
        ratios = _log_count_ratios(
            _count_document_frequencies(train_set, 1 << feature_bits), num_bad, num_good
        )
        model = _fit_averaged_model(
            train_set, ratios, cost, math.ceil((num_ngrams or 1) / ngrams_per_lot)
        )
        return _calibrate_model(
            replace(model, examples=num_bad + num_good), calibration_set
        )


def ngram_features(text: bytes, bits: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of ``text`` from three feature families.

    Word unigrams and bigrams capture the topic. Character shape n-grams capture formatting in any
    language, and n-grams of repeated-word flags capture keyword stuffing, regardless of the word.
    """
    blocks = (
        map(xxh3_64_intdigest, block.lower().split())
        for block in split_text_blocks(text)
    )
    words = np.concatenate(
        [np.empty(0, np.uint64), *(np.fromiter(block, np.uint64) for block in blocks)]
    )
    shapes = np.frombuffer(b"\0" + text.translate(_CHAR_SHAPE_TABLE), np.uint8)
    shapes = shapes[1:][shapes[1:] != shapes[:-1]]
    repeat_flags = (words[1:] == words[:-1]).view(np.uint8)
    ngrams = [words, mix_hash(words[:-1]) + words[1:]]
    ngram_specs = [
        (shapes, 2),
        (shapes, 4),
        (repeat_flags, 2),
        (repeat_flags, 4),
        (repeat_flags, 8),
    ]
    for salt, (symbols, length) in enumerate(ngram_specs, start=1):
        windows = np.ndarray(
            max(len(symbols) - length + 1, 0), f"<u{length}", symbols, strides=(1,)
        )
        ngrams.append(
            mix_hash(
                _sorted_unique(windows.astype(f"u{max(length, 4)}")).astype(np.uint64)
            )
            + np.uint64(salt)
        )
    return _sorted_unique(
        (mix_hash(np.concatenate(ngrams)) >> np.uint64(64 - bits)).astype(np.int32)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _pack_features(text: bytes, bits: int) -> tuple[int, bytes]:
    features = ngram_features(text, bits)
    return len(features), pack(np.diff(features, prepend=0))


def _unpack_features(packed_deltas: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed_deltas))


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scale binary features by their log-count ratios and normalise so long texts do not outweigh short ones."""
    values = ratios[features]
    return values / np.sqrt(1 + values @ values)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _count_document_frequencies(examples: DataFrame, num_features: int) -> np.ndarray:
    """Count the examples containing each feature, per label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_features), np.int64)
        for label, packed_deltas in iter_records(batches):
            counts[label][_unpack_features(packed_deltas)] += 1
        nonzero_idx = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "feature": nonzero_idx,
                "bad": counts[0, nonzero_idx],
                "good": counts[1, nonzero_idx],
            }
        )

    partial_counts = examples.select("label", "gaps").mapInArrow(
        count_partition, "feature bigint, bad bigint, good bigint"
    )
    return _sum_by_feature(partial_counts, num_features)


def _sum_by_feature(df: DataFrame, num_features: int) -> np.ndarray:
    """Group by ``feature``, sum the columns after it, and return a dense array with one row per summed column."""
    columns = df.columns[1:]
    sums = (
        df.groupBy("feature")
        .agg(*aliased_columns(**{column: f"sum({column})" for column in columns}))
        .toArrow()
    )
    dense = np.zeros((len(columns), num_features))
    dense[:, sums["feature"].to_numpy()] = [
        sums[column].to_numpy() for column in columns
    ]
    return dense


def _log_count_ratios(counts: np.ndarray, num_bad: int, num_good: int) -> np.ndarray:
    """Compute log-count ratios, smoothing both classes' rates equally so that rare features favour neither."""
    rates = counts / np.maximum([[num_bad], [num_good]], 1) + _SMOOTHING / max(
        min(num_bad, num_good), 1
    )
    return np.where(
        counts.sum(axis=0) >= _MIN_DOCUMENTS, np.log(rates[1] / rates[0]), 0
    ).astype(np.float32)


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    num_weights: int,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> np.ndarray:
    """Minimise half the squared L2 norm of the weights plus ``cost`` times the hinge loss over sparse examples.

    Each example is a tuple of feature indices, feature values and label sign. Each step solves exactly
    for one example's dual variable, bounded by 0 and ``cost``.
    """
    weights = np.zeros(num_weights, np.float32)
    duals = [0.0] * len(examples)
    squared_norms = [float(values @ values) for _, values, _ in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values, sign = examples[i]
            active_weights = weights[features]
            gradient = sign * float(active_weights @ values) - 1
            dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if dual != duals[i]:
                weights[features] = active_weights + (dual - duals[i]) * sign * values
                duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights


def _fit_averaged_model(
    examples: DataFrame, ratios: np.ndarray, cost: float, num_shards: int
) -> QualityModel:
    # The bias is the weight of an extra constant feature. The entry after it counts the fitted shards.
    bias_feature = len(ratios)
    fixed_point_scale = 1 << 32

    def fit_shard(shard: pa.Table) -> pa.Table:
        vectors = []
        for label, packed_deltas in iter_records(
            shard.sort_by("text_hash").select(["label", "gaps"]).to_batches()
        ):
            features = _unpack_features(packed_deltas)
            values = np.append(_scale_features(ratios, features), np.float32(1))
            vectors.append((np.append(features, bias_feature), values, 2 * label - 1))
        weights = np.append(dual_coordinate_descent(vectors, bias_feature + 1, cost), 1)
        nonzero_idx = np.flatnonzero(weights)
        # Use fixed-point integers so the sum does not depend on aggregation order.
        return pa.table(
            {
                "feature": nonzero_idx,
                "weight": np.rint(weights[nonzero_idx] * fixed_point_scale).astype(
                    np.int64
                ),
            }
        )

    sharded = examples.select(
        "*", *aliased_columns(lot=f"pmod(xxhash64(text_hash), {num_shards})")
    )
    (sums,) = _sum_by_feature(
        sharded.groupBy("lot").applyInArrow(fit_shard, "feature bigint, weight bigint"),
        bias_feature + 2,
    )
    mean_weights = sums[:-1] / max(sums[-1], fixed_point_scale)
    return QualityModel(
        ratios, mean_weights[:-1].astype(np.float32), float(mean_weights[-1])
    )


def _calibrate_model(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Fit Platt scaling (Platt 1999) to the margins of held-out examples, using a histogram of at most 801 bins.

    A weak prior regularises the fit when the examples are few or perfectly separable.
    """
    margin = apply_row_udf(
        lambda packed_deltas: model.margin(_unpack_features(packed_deltas)),
        "double",
        "gaps",
    ).alias("margin")
    binned = examples.select("label", margin).groupBy(
        *aliased_columns(bin="round(greatest(least(margin, 4), -4), 2)")
    )
    bins = sorted(
        binned.agg(*aliased_columns(texts="count(*)", good="sum(label)")).collect()
    )
    margins, bin_counts, good_counts = np.array(bins, float).reshape(-1, 3).T
    inputs = np.column_stack([margins, np.ones(len(margins))])

    # Use an upper bound on the Hessian so that updates never overshoot.
    inv_hessian = np.linalg.inv(inputs.T * bin_counts / 4 @ inputs + np.eye(2))
    coefs = prior = np.array([3.0, 0.0])
    for _ in range(2_000):
        coefs = coefs - inv_hessian @ (
            inputs.T @ (bin_counts * _sigmoid(inputs @ coefs) - good_counts)
            + coefs
            - prior
        )
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))
