"""Secret scanning tests. All credentials are fake, and most are randomly generated at runtime."""

import re
from random import Random

import numpy as np
import pytest

from clickflow.llm.char_cnn import CharCnn, Snippet, encode
from clickflow.llm.secret_examples import (
    FINDING_SCHEMA,
    fill_template,
    generate_synthetic_findings,
)
from clickflow.llm.secret_scan import (
    fit_secret_model,
    compute_recall_threshold,
    redact_secrets,
    scan_secrets,
)
from clickflow.sources.frames import read_dataset, create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return read_dataset(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_secret_model(generate_synthetic_findings(corpus))


def find_baseline_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_rule_based_findings_match_baseline_on_edge_cases(spark, model):
    rng = Random(13)
    parts = [
        "Token",
        "to\u212aen",
        "api_key",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    parts += ["AKIA", "x", "ABCD1234", "0123456789ab"]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    texts += [None, "", generate_text(rng, 50_000) + " secret=abcdef", "f" * 200_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result = scan_secrets(
        add_conflicting_columns(create_documents_df(spark, rows), "findings"), model
    ).collect()
    rule_spans = [
        [span[:3] for span in row.findings if span.kind != "model"] for row in result
    ]
    assert rule_spans == [find_baseline_spans(text or "") for _, text in rows]
    assert {span[0] for spans in rule_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_conflicting_columns_preserved(result)
    assert scan_secrets(create_documents_df(spark, []), model).collect() == []


def test_recall_precision_and_calibration_on_unseen_findings(corpus, model):
    findings = generate_synthetic_findings(corpus, 3000, seed=99).collect()
    eval_rows = [row for row in findings if row.kind in model.thresholds]
    probs = model.probabilities(
        [Snippet(row.before, row.value, row.after) for row in eval_rows]
    )
    labels = np.array([row.label == 1 for row in eval_rows])
    flagged = probs >= [model.thresholds[row.kind] for row in eval_rows]
    assert flagged[labels].mean() > 0.96 and labels[flagged].mean() > 0.93
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert labels[probs > 0.9].mean() > 0.9 > 0.1 > labels[probs < 0.1].mean()


def test_model_uses_context_to_redact_secrets_missed_by_rules(spark, model):
    rng = Random(14)
    key, blob = (
        fill_template(template, [], rng)
        for template in ("ghp_{alnum:36-36}", "{base64:48-48}")
    )
    cases = {
        f"then use {key} for it": "then use [REDACTED] for it",
        f"and signing_key: {blob} too": "and signing_key: [REDACTED] too",
        "at postgres://app:Zk81qPw2Lx@db.example.com/a": (
            "at postgres://app:[REDACTED]@db.example.com/a"
        ),
        f'é token = "{"ab12" * 10}" end': 'é [REDACTED]" end',
    }
    benign_texts = [
        f"see data:image/png;base64,{blob} here",
        "mail anna.12@mail.example.org",
        None,
        "",
    ]
    benign_texts += [
        fill_template("the number 4{digits:15-15} was", [], rng) for _ in range(300)
    ]
    result = redact_secrets(
        create_documents_df(spark, enumerate([*cases, *benign_texts])), model
    ).collect()
    assert [row.text for row in result] == [*cases.values(), *benign_texts]


def test_no_false_positives_on_clean_sample_documents(corpus, model):
    for row in scan_secrets(corpus, model).collect():
        assert bool(row.findings) == bool(find_baseline_spans(row.text)), row.findings


def test_falls_back_to_rules_without_labelled_secrets(spark):
    rows = [(None, None, None, None, 0), ("value", "a", "b", "c", None)]
    untrained_model = fit_secret_model(
        create_small_dataframe(spark, rows, FINDING_SCHEMA)
    )
    [row] = scan_secrets(
        create_documents_df(spark, [(1, "pwd=Zk81qPw2 token=abcdef")]), untrained_model
    ).collect()
    assert [span.kind for span in row.findings] == ["assign"]


def test_threshold_is_lowered_to_meet_target_recall():
    positive_scores = np.arange(1, 100) / 100
    assert compute_recall_threshold(positive_scores, 0.95, 1) == 0.05
    assert compute_recall_threshold(positive_scores, 0.2, 1) == 0.5
    assert compute_recall_threshold(positive_scores[:5], 0.95, 0.3) == 0.3


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    network = CharCnn(
        {k: v.astype(float) for k, v in CharCnn.untrained(rng).parameters.items()}
    )
    codes, _ = encode(
        [Snippet("key = ", "Ab3$x9", " and"), Snippet("", "long" * 20, "")]
    )
    targets = np.array([1.0, 0.0, 0.0])

    def compute_loss(params):
        logits = CharCnn(params).forward(codes)[-1]
        return np.mean(np.logaddexp(0, logits) - logits * targets)

    for name, gradient in network.gradients(codes, targets).items():
        step = rng.normal(size=gradient.shape) * 1e-7
        perturbed_params = network.parameters | {name: network.parameters[name] + step}
        loss_delta = compute_loss(perturbed_params) - compute_loss(network.parameters)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3), name
