"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lendrisk.llm import quality_classifier
from lendrisk.llm.chat import render_per_participant
from lendrisk.llm.decontamination import to_continuation_tasks, find_contamination
from lendrisk.llm.frames import stored
from lendrisk.llm.host_rules import evaluate_documents
from lendrisk.llm.html_extraction import extract_main_text
from lendrisk.llm.identifiers import FORMAT_KINDS
from lendrisk.llm.minhash import MinHash
from lendrisk.llm.mixing import MixtureConfig, plan_mix
from lendrisk.llm.near_duplicates import find_near_duplicates
from lendrisk.llm.personal_data import find_personal_data, filter_spans_by_kind
from lendrisk.llm.sharding import (
    ShardingConfig,
    assign_shards,
    link_equal_texts,
    row_size_bytes,
)

SHARDING_CONFIG = ShardingConfig(shards=24)
MIXTURE_CONFIG = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 20% holdout of documents whose labels are reserved for testing the classifier."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(labels["doc_id"])).select(
        "doc_id", col("quality").alias("label")
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_continuation_tasks(read_table(spark, data_dir, "benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by byte size, with identical texts co-located and a checksum per text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = crc32(coalesce("text", lit("")))
    sized_docs = docs.withColumns(
        {"size": row_size_bytes("text"), "text_crc32": checksum}
    )
    return assign_shards(
        sized_docs, link_equal_texts(docs), SHARDING_CONFIG, drop_text=True
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule counts and verdict, using its source as the host."""
    return evaluate_documents(
        read_table(spark, data_dir, "documents"), host=col("source")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE_CONFIG)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "has_template",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding the held-out labels from training."""
    features = stored(
        quality_classifier.describe(read_table(spark, data_dir, "documents"))
    )
    model = quality_classifier.fit(features, training_labels(spark, data_dir))
    scored = features.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the supporting evidence."""
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a minimum Jaccard similarity of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the format-matched identifiers, and all spans as a string."""

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ),
        sha2(serialize_spans(filter_spans_by_kind("spans", *FORMAT_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    return render_per_participant(read_table(spark, data_dir, "conversations"))
