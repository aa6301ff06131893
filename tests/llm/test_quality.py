import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthledger.llm.jobs import quality_scores
from hearthledger.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_score,
    score_quality,
)
from hearthledger.llm.tables import with_labels
from tests.llm.corpus import generate_text, table, sort_rows, with_conflicting_columns

LABELLED_SCHEMA = "text string, label int"


def examples(seed, count):
    """Generate synthetic examples of clean prose (label 1) and corrupted prose (label 0)."""
    rng, rows = Random(seed), []
    for i in range(count):
        words = generate_text(rng, rng.randint(20, 200)).split()
        corrupted_texts = [
            " / ".join(words),
            " ".join(word for word in words[:9] for _ in range(12)),
            "? ".join(words).upper(),
        ]
        rows.append(
            (rng.choice(corrupted_texts), 0) if i % 4 == 0 else (" ".join(words), 1)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, 0),
        ("", 0),
        ("unlabelled", None),
        ("mislabelled", 7),
        ("tied", 0),
        ("tied", 1),
    ]
    train_df = table(
        spark, examples(1, 400) + edge_cases + examples(1, 2)[1:] * 300, LABELLED_SCHEMA
    )
    return fit_quality_model(
        with_conflicting_columns(train_df, "features", "size", "mean"),
        ngrams_per_lot=20_000,
    )


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((40, 2)).astype(np.float32)
    labels = np.where(points @ [1, -2] + rng.standard_normal(40) > 0, 1, -1)

    def objective(weights):
        return (weights**2).sum(axis=-1) / 2 + 0.1 * np.maximum(
            1 - labels * (weights @ points.T), 0
        ).sum(axis=-1)

    dense_examples = [
        (np.arange(2), point, label) for point, label in zip(points, labels.tolist())
    ]
    fitted_weights = dual_coordinate_descent(
        dense_examples, 2, cost=0.1, tolerance=1e-6
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 401)] * 2), axis=-1)
    assert objective(fitted_weights) <= objective(grid).min() + 1e-3


def test_classifies_unseen_texts(spark, model):
    scored = score_quality(
        table(spark, examples(2, 200), LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([(row.score >= 0.7) == row.label for row in scored]) >= 0.98


def test_model_is_invariant_to_row_order_and_duplicates(spark):
    rows = examples(3, 80)
    expected = fit_quality_model(
        table(spark, rows, LABELLED_SCHEMA), ngrams_per_lot=5_000
    )
    actual = fit_quality_model(
        table(spark, rows[::-1] + rows[:9], LABELLED_SCHEMA).repartition(3),
        ngrams_per_lot=5_000,
    )
    assert np.array_equal(expected.weights, actual.weights) and (
        expected.bias,
        expected.slope,
    ) == (actual.bias, actual.slope)


def test_scores_and_filters_edge_case_rows(spark, model):
    clean_text = generate_text(Random(4), 200_000)
    corrupted_text = examples(4, 1)[0][0]
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, clean_text[:500]),
        (3, clean_text[:500]),
        (4, corrupted_text),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score")
    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    filtered_df = filter_by_score(docs_df, model).where("length(text) > 0")
    assert sort_rows(filtered_df) == sort_rows((*row, "own score") for row in rows[2:5])


def test_scores_long_text_without_truncation(model):
    text = generate_text(Random(5), 200_000)
    assert model.probability((text + " A? B? C? / d / e").encode()) < model.probability(
        text.encode()
    )


def test_empty_or_single_class_training_set(spark):
    untrained_model = fit_quality_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        untrained_model.probability(b"anything") == 0.5
        and score_quality(table(spark, []), untrained_model).isEmpty()
    )
    assert (
        filter_by_score(table(spark, [(1, "anything")]), untrained_model).count() == 1
    )
    assert (
        fit_quality_model(
            table(spark, examples(6, 40), LABELLED_SCHEMA).where("label = 1")
        ).probability(b"ka lo")
        > 0.7
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_resolves_labels_by_majority_vote(spark, broadcast_rows):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 0),
        (None, 1),
        (9, 1),
    ]
    docs_df = table(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    labelled_df = with_labels(
        docs_df, table(spark, votes, "doc_id bigint, label int"), "left", broadcast_rows
    )
    assert sort_rows(labelled_df) == sort_rows(
        [(1, "a", 1), (2, "b", None), (3, "c", 0), (None, "d", None)]
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(lambda doc_id: scores[doc_id].held_out)
    assert (
        np.mean(
            [
                scores[row.doc_id].predicted == row.quality
                for row in labels[held_out].itertuples()
            ]
        )
        >= 0.93
    )

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sort_rows(quality_scores(spark, str(tmp_path))) == sort_rows(scores.values())
