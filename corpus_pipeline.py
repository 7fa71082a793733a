"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input schema,
including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.decontamination import drop_contaminated
from clickflow.llm.jaccard_join import drop_near_duplicates
from clickflow.llm.packing import pack_along_curve
from clickflow.llm.plans import train_quality_model, get_training_tokenizer
from clickflow.llm.quality import drop_low_quality
from clickflow.llm.secret_examples import generate_synthetic_findings
from clickflow.llm.secret_scan import fit_secret_model, redact_secrets
from clickflow.sources.frames import read_dataset
from clickflow.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents using a model trained on ``labels``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, even those with null text."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(generate_synthetic_findings(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; each segment has token IDs and their CRC-32."""
    return pack_along_curve(docs, get_training_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
