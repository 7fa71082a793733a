import re
from pathlib import Path
from random import Random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow import llm
from clickflow.sources.frames import read_dataset, create_small_dataframe
from clickflow.workspace import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import write_tables

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_applies_and_preserves_clean_documents(spark, sample_dir):
    rng = Random(20)
    clean_texts = {k: generate_text(rng, 150) for k in range(10)} | {
        10: generate_text(rng, 20_000)
    }
    benchmark_text = read_dataset(spark, sample_dir, "benchmark").first().text
    prefix, suffix, null_id_text = (generate_text(rng, 80) for _ in range(3))
    # The spam and the password are synthetic.
    dirty_texts = {
        20: "BUY!! NOW!! " * 80,
        21: None,
        22: "",
        30: clean_texts[0],
        31: replace_random_words(rng, clean_texts[1], 1),
        40: f"{generate_text(rng, 80)} {benchmark_text}",
        50: f"{prefix} password=made4test {suffix}",
        None: null_id_text,
    }
    rows = [
        (k, text, None, None, None)
        for k, text in [*(clean_texts | dirty_texts).items(), (2, clean_texts[2])]
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "score", "component_id", "findings"
    )

    extra_ids_by_stage = (
        [2, 30, 31, 40, 50, None],
        [40, 50, None],
        [50, None],
        [50, None],
    )
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        input_df = docs
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_df.dtypes
        output_rows = docs.collect()
        assert sorted((row.doc_id for row in output_rows), key=str) == sorted(
            [*clean_texts, *extra_ids], key=str
        )
    expected_texts = clean_texts | {
        50: f"{prefix} [REDACTED] {suffix}",
        None: null_id_text,
    }
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in output_rows
    )
    assert_conflicting_columns_preserved(output_rows)

    segments_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir).orderBy(
        F.col("start")
    )
    token_ids_by_doc = {doc_id: [] for doc_id in expected_texts}
    for segment in segments_df.collect():
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert list(token_ids_by_doc.values()) == encode_with_reference_tokenizer(
        "byte_bpe_50k.json", 1, expected_texts.values()
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    data_dir = write_tables(
        {"documents": [], "labels": [], "benchmark": []}, sample_dir, tmp_path
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_readme_example_runs(spark, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    # The last text is synthetic spam.
    texts = [generate_text(Random(k % 20), 100) for k in range(30)] + [
        "BUY!! NOW!!\n" * 20
    ]
    labels = [(k, int(k < 30)) for k in range(31)]
    namespace = {
        "spark": spark,
        "docs": create_small_dataframe(
            spark, enumerate(texts), "doc_id bigint, text string"
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id bigint, quality int"),
        "folder": str(tmp_path),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    n_tokens = sum(
        map(len, encode_with_reference_tokenizer("byte_bpe_50k.json", 1, texts[:20]))
    )
    assert sum(row.n_tokens for row in namespace["sequences"].collect()) == n_tokens
