"""Detect and redact credentials with regex rules and a character-level CNN.

Base rule matches are always reported. Looser patterns generate additional candidates, which the CNN
classifies in context. Its output is calibrated to a probability on held-out findings, which are
also used to choose thresholds that meet a target recall.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import decode_strings
from clickflow.llm.char_cnn import CONTEXT_CHARS, CharCnn, Snippet
from clickflow.llm.frames import column, text_or_empty, text_udf
from clickflow.llm.optimize import minimize, sigmoid
from clickflow.llm.secret_candidates import (
    BASE_RULES,
    CANDIDATE_RULES,
    find_all_candidates,
)

MODEL_KIND = "model"
FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
FINDING_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "probability": pa.float64(),
}

# Values are hashed into this many folds, and one fold is held out for calibration.
CALIBRATION_FOLDS = 4


class Finding(NamedTuple):
    """A span in code points (end exclusive) and the model's probability that it is a secret."""

    kind: str
    start: int
    end: int
    probability: float


@dataclass(frozen=True)
class SecretModel:
    """The CNN, its Platt scaling parameters, and a decision threshold per candidate kind."""

    network: CharCnn
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, snippets: list[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet's value is a secret."""
        return sigmoid(self.slope * self.network.log_odds(snippets) + self.intercept)


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    sample_findings: int = 20_000,
    epochs: int = 4,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with ``kind``, ``before``, ``value``, ``after`` and ``label`` (1: secret).

    At most ``sample_findings`` rows are used, sampled by hash. Each kind's threshold is 0.5, or
    lower if needed to meet ``min_recall``; kinds with too few positive examples fall back to the
    global threshold. Labels other than 0 or 1 are ignored, and null strings are treated as empty.
    If the calibration set contains no secrets, only base rule matches are reported.
    """
    sample = (
        findings.filter(F.col("label").isin(0, 1))
        .select(
            text_or_empty("kind").alias("kind"),
            F.right(text_or_empty("before"), F.lit(CONTEXT_CHARS)).alias("before"),
            text_or_empty("value").alias("value"),
            F.left(text_or_empty("after"), F.lit(CONTEXT_CHARS)).alias("after"),
            F.col("label").cast("int"),
        )
        .withColumn(
            "held_out", F.pmod(F.xxhash64("value"), F.lit(CALIBRATION_FOLDS)) == 0
        )
        .orderBy(F.xxhash64("kind", "before", "value", "after", "label"))
        .limit(sample_findings)
        .toArrow()
    )
    train, holdout = (
        sample.filter(pc.field("held_out") == flag) for flag in (False, True)
    )
    network = CharCnn.fit(_to_snippets(train), train["label"].to_numpy(), epochs, seed)
    logits = network.log_odds(_to_snippets(holdout))
    labels = holdout["label"].to_numpy()
    slope, intercept = _fit_platt_scaling(logits, labels)
    secret_probs = sigmoid(slope * logits + intercept)[labels == 1]
    secret_kinds = holdout["kind"].to_numpy()[labels == 1]
    global_threshold = compute_recall_threshold(
        secret_probs, min_recall, secret_probs.min(initial=math.inf)
    )
    thresholds = {
        kind: compute_recall_threshold(
            secret_probs[secret_kinds == kind], min_recall, global_threshold
        )
        for kind in CANDIDATE_RULES
    }
    return SecretModel(network, slope, intercept, thresholds)


def compute_recall_threshold(
    secret_probs: np.ndarray, min_recall: float, fallback: float
) -> float:
    """Return the highest threshold, capped at 0.5, whose expected recall meets ``min_recall``.

    A new secret scores below the k-th lowest of n known ones with probability at most k / (n + 1).
    """
    rank = math.floor((len(secret_probs) + 1) * (1 - min_recall))
    return (
        min(0.5, np.sort(secret_probs)[rank - 1])
        if 0 < rank <= len(secret_probs)
        else fallback
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``findings`` array of `Finding` structs, sorted by start offset and then rule order.

    A finding's kind is the name of a base rule, or "model" for a candidate that meets its threshold
    and is not contained in another finding. No shuffle is needed.

    Null and empty texts have no findings, and long texts and candidates are not truncated. All rows
    and columns are preserved, including duplicate rows; an existing ``findings`` is overwritten.
    """
    scan_udf = text_udf(
        docs.sparkSession, partial(_build_findings_array, model), FINDINGS_TYPE
    )
    return docs.withColumn("findings", scan_udf(text_or_empty(text_col)))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    placeholder: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Redact the spans that `scan_secrets` finds, merging overlapping or adjacent ones.

    Null texts stay null, and everything else is unchanged.
    """
    redact_udf = text_udf(
        docs.sparkSession, partial(_redact_texts, model, placeholder), "string"
    )
    return docs.withColumn(
        text_col, F.coalesce(redact_udf(text_or_empty(text_col)), column(text_col))
    )


def _to_snippets(findings: pa.Table) -> list[Snippet]:
    return [Snippet(**row) for row in findings.select(Snippet._fields).to_pylist()]


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt slope and intercept. Label smoothing keeps them finite on separable classes."""
    n_secrets = labels.sum()
    targets = np.where(
        labels, (n_secrets + 1) / (n_secrets + 2), 1 / (len(labels) - n_secrets + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = inputs @ params
        return (
            np.logaddexp(0, log_odds).sum() - log_odds @ targets,
            (sigmoid(log_odds) - targets) @ inputs,
        )

    return minimize(objective, np.array([1.0, 0.0]))


def _detect_secrets(model: SecretModel, texts: pa.Array) -> list[list[Finding]]:
    candidates = find_all_candidates(texts)
    # Sort enclosing spans first. For equal spans, the stable sort keeps base rule matches first.
    candidates.sort(key=lambda entry: (entry[1].start, -entry[1].end))
    probabilities = model.probabilities(
        [candidate.snippet for _, candidate in candidates]
    )
    findings_by_text: list[list[Finding]] = [[] for _ in range(len(texts))]
    covered_end = [0] * len(texts)
    for (text_idx, (kind, start, end, _)), probability in zip(
        candidates, probabilities.tolist()
    ):
        if kind not in BASE_RULES:
            if probability < model.thresholds[kind] or end <= covered_end[text_idx]:
                continue
            kind = MODEL_KIND
        findings_by_text[text_idx].append(Finding(kind, start, end, probability))
        covered_end[text_idx] = max(covered_end[text_idx], end)
    kind_order = [*BASE_RULES, MODEL_KIND]
    return [
        sorted(spans, key=lambda span: (span.start, kind_order.index(span.kind)))
        for spans in findings_by_text
    ]


def _build_findings_array(model: SecretModel, texts: pa.Array) -> pa.Array:
    return pa.array(_detect_secrets(model, texts), pa.list_(pa.struct(FINDING_FIELDS)))


def _redact_texts(model: SecretModel, placeholder: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for texts that have no findings."""
    results: list[str | None] = [None] * len(texts)
    for text_idx, findings in enumerate(_detect_secrets(model, texts)):
        if findings:
            [text], parts, cursor = (
                decode_strings(texts[text_idx : text_idx + 1]),
                [],
                0,
            )
            for _, start, end, _ in findings:
                if start > cursor or not parts:
                    parts += [text[cursor:start], placeholder]
                cursor = max(cursor, end)
            results[text_idx] = "".join(parts) + text[cursor:]
    return pa.array(results, pa.string())
