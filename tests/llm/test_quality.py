from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import plans
from clickflow.llm.crf import ChainCrf
from clickflow.llm.quality import drop_low_quality, fit_quality_model, score_quality
from clickflow.sources.frames import read_dataset, create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Synthetic spam.
SPAM_TEXT = "BUY!! NOW!! CHEAP!! OFFER!! " * 10


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return plans.train_quality_model(spark, sample_dir)


def crf_from_params(params):
    return ChainCrf(params[:3], params[3], params[4:].reshape(2, 2))


def test_marginals_loss_and_gradient_match_enumeration():
    rng = np.random.default_rng(11)
    params = rng.normal(size=8)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    bounds = np.array([0, 1, 1, 6, 9])
    crf = crf_from_params(params)
    expected_marginals, expected_loss = [], 0
    for start, stop in ((0, 1), (1, 6), (6, 9)):
        paths = np.array(list(product((0, 1), repeat=stop - start)))
        emissions = paths @ (features[start:stop] @ crf.weights + crf.bias)
        potentials = np.exp(
            emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(potentials @ paths / potentials.sum())
        expected_loss -= np.log(
            potentials[(paths == labels[start:stop]).all(axis=1)][0] / potentials.sum()
        )
    assert crf.marginals(features, bounds) == pytest.approx(expected_marginals)
    loss, gradient = crf.loss(features, labels, bounds)
    assert loss == pytest.approx(expected_loss)
    perturbed_losses = [
        crf_from_params(params + step).loss(features, labels, bounds)[0]
        for step in np.eye(8) * 1e-6
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_held_out_accuracy(spark, sample_dir, model):
    scored_df = score_quality(read_dataset(spark, sample_dir, "documents"), model)
    labels_df = read_dataset(spark, sample_dir, "labels")
    held_out_df = scored_df.filter(plans.is_held_out()).join(labels_df, "doc_id")
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy_by_class = dict(
        map(tuple, held_out_df.groupBy("quality").agg(accuracy).collect())
    )
    assert accuracy_by_class[1] > 0.97 and accuracy_by_class[0] > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, model, tmp_path):
    flipped_label = F.when(plans.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_dataset(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert plans.train_quality_model(spark, str(tmp_path)).weights == pytest.approx(
        model.weights
    )


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    good_lines = [generate_text(Random(k), 40).replace("\n", " ") for k in range(4)]
    lines = [*good_lines[:2], SPAM_TEXT.strip(), SPAM_TEXT.strip(), *good_lines[2:]]
    [row] = score_quality(
        create_documents_df(spark, [(1, "\n\n".join(lines))]), model
    ).collect()
    assert (row.n_lines, row.bad_lines) == (6, [2, 3])
    assert row.score == pytest.approx(
        sum(map(len, good_lines)) / sum(map(len, lines)), abs=0.1
    )


def test_handles_edge_cases_with_conflicting_columns(spark, model):
    long_text = generate_text(Random(12), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, long_text),
        (4, long_text),
        (None, long_text),
        (5, SPAM_TEXT * 500),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "score")
    result = score_quality(docs_df, model).collect()
    assert [row.predicted for row in result] == [0, 0, 0, 1, 1, 1, 0]
    assert [row.score for row in result[:3]] == [0, 0, 0]
    assert_conflicting_columns_preserved(result)
    assert [row.score for row in drop_low_quality(docs_df, model).collect()] == [
        "score"
    ] * 3
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_model_without_valid_labels_accepts_all_non_null_texts(spark):
    docs_df = create_documents_df(
        spark, [(1, SPAM_TEXT), (2, SPAM_TEXT), (3, None), (None, SPAM_TEXT)]
    )
    label_rows = [(1, 0), (1, 1), (2, None), (2, 7), (3, 0), (None, 0), (99, 0)]
    untrained_model = fit_quality_model(
        docs_df, create_small_dataframe(spark, label_rows, "doc_id bigint, quality int")
    )
    assert drop_low_quality(docs_df, untrained_model).count() == 3
