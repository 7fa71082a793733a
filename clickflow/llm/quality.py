"""Score document quality as the length-weighted share of lines that a CRF classifies as good."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import arrays
from clickflow.llm.crf import ChainCrf
from clickflow.llm.frames import (
    column,
    sample_by_hash,
    checkpoint_and_clean_up,
    text_or_empty,
    text_udf,
    with_udf_fields,
)
from clickflow.llm.line_features import (
    N_FEATURES,
    extract_line_features,
    add_neighbour_features,
)

THRESHOLD = 0.7
SCORE_SCHEMA = "score double, predicted int, n_lines bigint, bad_lines array<bigint>"

# Prior log-odds that a line is good. A model fitted without training examples keeps every text.
PRIOR_LOG_ODDS = 2.0

# Prior scales for the feature weights of a line and of its two neighbours. All lines of a training
# document share one label, so without this prior the fit would overweight the neighbours.
WEIGHT_PRIOR_SCALES = (10.0, 0.3, 0.3)

# Training sequences are built by shuffling and concatenating runs of consecutive lines.
RUN_LINES = 6
CHAIN_LINES = 24


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 10_000,
    sample_lines: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ChainCrf:
    """Fit the line-level CRF on the documents that ``labels`` marks as good (1) or bad (0).

    Training uses up to ``sample_docs`` labelled documents, sampled by id hash, and at most
    ``sample_lines`` lines from the middle of each. Lines inherit their document's label. Runs of
    lines are shuffled and concatenated so that the model also sees quality change within a text.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored, and
    duplicates count once. With no valid labels, the model accepts every text that contains a word.
    """
    label = column(label_col)
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(column(id_col).alias("id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .join(docs.select(column(id_col).alias("id")).distinct(), "id", "left_semi")
    )
    sampled_labels = sample_by_hash(
        checkpoint_and_clean_up(valid_labels), F.xxhash64("id"), sample_docs
    )
    features_udf = text_udf(
        docs.sparkSession,
        partial(_extract_middle_line_features, sample_lines),
        "binary",
    )
    sample = (
        docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select(
            "label",
            F.xxhash64("id", "text").alias("draw"),
            features_udf("text").alias("lines"),
        )
        .orderBy("draw")
        .limit(sample_docs)
        .toArrow()
    )
    return _fit(sample["lines"].combine_chunks(), sample["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: ChainCrf,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a quality ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score is the mean probability that a line is good, weighted by line length. Blank lines are
    ignored: ``n_lines`` counts the non-blank lines, and ``bad_lines`` holds the zero-based indices
    of those that are more likely bad than good. Scoring uses only the text and needs no shuffle.

    Null texts and texts without words score 0, and long texts are not truncated. All rows and
    columns are preserved, including duplicate rows; columns with an output name are overwritten.
    """
    return with_udf_fields(
        docs, partial(_score, model, threshold), SCORE_SCHEMA, text_or_empty(text_col)
    )


def drop_low_quality(
    docs: DataFrame,
    model: ChainCrf,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` accepts, unchanged."""
    score_udf = text_udf(
        docs.sparkSession, partial(_score, model, threshold), SCORE_SCHEMA
    )
    return docs.filter(score_udf(text_or_empty(text_col))["predicted"] == 1)


def _extract_middle_line_features(most: int, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    n_lines = np.diff(lines.bounds)
    n_sampled = np.minimum(n_lines, most)
    features = lines.features[
        arrays.concat_ranges(lines.bounds[:-1] + (n_lines - n_sampled) // 2, n_sampled)
    ]
    return arrays.to_binary_array(
        features.ravel(), arrays.lengths_to_offsets(n_sampled) * N_FEATURES
    )


def _fit(lines: pa.Array, labels: np.ndarray) -> ChainCrf:
    data, byte_offsets = arrays.byte_view(lines)
    features = data.view(np.float32).reshape(-1, N_FEATURES)
    doc_offsets = byte_offsets // (N_FEATURES * features.itemsize)
    run_offsets = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], RUN_LINES))
    run_order = np.random.default_rng(0).permutation(len(run_offsets) - 1)
    shuffled_idx = arrays.concat_ranges(
        run_offsets[run_order], np.diff(run_offsets)[run_order]
    )
    chain_offsets = np.append(
        np.arange(0, len(shuffled_idx), CHAIN_LINES), len(shuffled_idx)
    )
    return ChainCrf.fit(
        add_neighbour_features(features[shuffled_idx], chain_offsets),
        np.repeat(labels, np.diff(doc_offsets))[shuffled_idx],
        chain_offsets,
        np.repeat(WEIGHT_PRIOR_SCALES, N_FEATURES),
        PRIOR_LOG_ODDS,
    )


def _score(model: ChainCrf, threshold: float, texts: pa.Array) -> pa.StructArray:
    features, lengths, offsets = extract_line_features(texts)
    good_probs = model.marginals(add_neighbour_features(features, offsets), offsets)
    text_idx = arrays.parent_indices(offsets)
    total_length = np.bincount(text_idx, lengths, len(texts))
    score = np.bincount(text_idx, good_probs * lengths, len(texts)) / np.maximum(
        total_length, 1
    )
    bad_idx = np.flatnonzero(good_probs < 0.5)
    return arrays.to_struct_array(
        score=score,
        predicted=(score >= threshold).astype(np.int32),
        n_lines=np.diff(offsets),
        bad_lines=arrays.to_list_array(
            bad_idx - offsets[text_idx[bad_idx]], np.searchsorted(bad_idx, offsets)
        ),
    )
