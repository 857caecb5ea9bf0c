"""Split oversized LSH buckets whose documents collide in a band only because they quote the same passage.

Uses prefix filtering (Xiao et al., 2008): sufficiently similar sets share so many shingles that the rarest shared one
cannot be among the most frequent in either set. Bucketing on the rarer shingles is therefore enough, and excludes the
common passage. Full shingle sets are ranked, so no similar pair is missed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from lendrisk.llm.frames import ScratchDir
from lendrisk.operators.joins import join_lookup


def rebucket_by_rare_shingles(
    shingle_sets: DataFrame, threshold_percent: int, scratch: ScratchDir
) -> DataFrame:
    """Map (``node``, ``shingles``) to (``bucket``, ``node``, ``n_shingles``) so that similar sets share a bucket.

    A shingle's ``reach`` is an upper bound on its set's overlap with another set when they share no rarer shingle.
    """
    postings = scratch.save(shingle_sets).selectExpr(
        "node", "size(shingles) AS n_shingles", "shingles"
    )
    postings = postings.select(
        "node", "n_shingles", explode("shingles").alias("bucket")
    )
    shared_shingles = scratch.save(
        postings.groupBy("bucket")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    max_overlap = col("reach").cast("long")
    set_size = col("n_shingles").cast("long")
    rare_shingles = scratch.save(
        join_lookup(postings, shared_shingles, ["bucket"], spread_by="node")
        .filter("holders IS NOT NULL")
        .select(
            "bucket",
            "node",
            "n_shingles",
            row_number().over(frequency_window).alias("reach"),
        )
        .filter(100 * max_overlap >= threshold_percent * set_size)
    )
    min_set_sizes = scratch.save(
        rare_shingles.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    )
    return (
        join_lookup(rare_shingles, min_set_sizes, ["bucket"], spread_by="node")
        .filter(
            100 * max_overlap
            >= threshold_percent * (set_size + col("smallest") - max_overlap)
        )
        .select("bucket", "node", "n_shingles")
    )
