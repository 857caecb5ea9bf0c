"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output, and the data directory with the labels and benchmark.
Every stage preserves all input columns, treats null text as empty and processes text without truncation. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lendrisk.llm import jobs, quality_classifier
from lendrisk.llm.decontamination import drop_contaminated
from lendrisk.llm.frames import scratch_space, stored
from lendrisk.llm.mixing import mix
from lendrisk.llm.near_duplicates import drop_near_duplicates
from lendrisk.llm.sharding import assign_shards, link_shared_passages
from lendrisk.sources.filesystem import fingerprint
from lendrisk.sources.store import Store


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents. Keep all rows if none are labelled."""
    model = quality_classifier.fit(
        quality_classifier.describe(docs), jobs.training_labels(spark, sf_dir)
    )
    return quality_classifier.filter_by_quality(docs, model, jobs.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words are never duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    return drop_contaminated(docs, jobs.benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to match the target source weights. Null counts as its own source."""
    return mix(docs, jobs.MIXTURE_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, preferring to co-locate documents that share a passage.

    Copies of a document are always assigned to the same shard, each in a separate slot.
    """
    return assign_shards(docs, link_shared_passages(docs), jobs.SHARDING_CONFIG)


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``output_dir`` under the stage's name.

    An interrupted run resumes after its last completed stage. If an input file, a setting in ``jobs`` or the
    release has changed, all stages rerun and write new versions alongside the old ones.
    """
    input_fingerprint = fingerprint(
        spark,
        [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")],
    )
    store = Store.open(spark, output_dir).derived_from(
        input_fingerprint, jobs.MIN_QUALITY, jobs.MIXTURE_CONFIG, jobs.SHARDING_CONFIG
    )
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.is_done(name)
            else store.write(name, stage(spark, docs, sf_dir))
        )
    return docs
