"""Plans that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). When an operator's
output is as large as the corpus, the plan returns checksums instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.crf import ChainCrf
from clickflow.llm.decontamination import flag_contamination
from clickflow.llm.embedding_dedup import flag_embedding_duplicates
from clickflow.llm.html_extraction import extract_main_text
from clickflow.llm.jaccard_join import jaccard_components
from clickflow.llm.packing import pack_along_curve
from clickflow.llm.quality import fit_quality_model, score_quality
from clickflow.llm.secret_candidates import BASE_RULES
from clickflow.llm.secret_examples import generate_synthetic_findings
from clickflow.llm.secret_scan import fit_secret_model, scan_secrets
from clickflow.llm.substring_dedup import remove_repeated_windows
from clickflow.llm.token_files import read_token_files, write_token_files
from clickflow.llm.tokenizing import DocumentTokenizer
from clickflow.llm.warc import read_warc, write_warc
from clickflow.sources.frames import read_dataset
from clickflow.workspace import new_scratch_path


def get_training_tokenizer() -> DocumentTokenizer:
    """Load the byte-level BPE tokenizer for training sequences, with end-of-document id 1."""
    return DocumentTokenizer.load("byte_bpe_50k.json", end_id=1)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line-level quality model on the documents, excluding held-out labels."""
    labels = read_dataset(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_dataset(spark, data_dir, "documents"), labels)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, using consensus across pages from the same host."""
    pages = read_dataset(spark, data_dir, "pages")
    return extract_main_text(pages).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
        "by_consensus",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "item_share", "match_kind"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    docs = read_dataset(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_lines",
        F.size("bad_lines").cast("bigint").alias("n_bad_lines"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    return flag_embedding_duplicates(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    docs = read_dataset(spark, data_dir, "documents")
    return jaccard_components(docs).select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once and summarize the result per document."""
    return remove_repeated_windows(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "repeat_length",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a digest of base-rule findings."""
    docs = read_dataset(spark, data_dir, "documents")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        docs, fit_secret_model(generate_synthetic_findings(docs))
    ).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_RULES
        ],
        F.sha2(format_spans(filter_findings(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_along_curve(
        read_dataset(spark, data_dir, "documents"), get_training_tokenizer()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as bit-packed token shards, read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "token_files")
    tokenizer = DocumentTokenizer.load("word_bpe_49k.json", end_id=2)
    write_token_files(read_dataset(spark, data_dir, "documents"), output_dir, tokenizer)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to seekable WARC files, read them back and summarize each record."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_dataset(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
