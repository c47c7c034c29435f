"""Approximate measures: distinct counts, class-size quantiles, sampled scores.

Sketches (HyperLogLog++ for distinct counts, a greedy quantile summary for
percentiles) run with map-side partial aggregation: each task builds a small
sketch and only sketches are shuffled, so the cost does not depend on how
many distinct values exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.measure import complete
from kcloak.operators.recode import identity_labels, level_labels, recode
from kcloak.operators.scoring import CandidateCounts
from kcloak.plans.anonymization import GENERALIZATION_LEVEL
from kcloak.plans.census import CENSUS_QIDS, SENSITIVE, census, standard_edges

# Relative standard deviation asked of HyperLogLog++; 1% keeps estimates well
# within 5% of the exact count.
DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]
# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def approx_class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct QID combinations, raw (null a value) and at hierarchy level one (complete rows)."""
    labels = StoredTable(level_labels(standard_edges(spark, data_dir), GENERALIZATION_LEVEL))
    rows = recode(census(spark, data_dir).select(*CENSUS_QIDS), labels, CENSUS_QIDS, suffix="__l1")
    lvl = [f"{q}__l1" for q in CENSUS_QIDS]
    return rows.agg(
        F.approx_count_distinct(F.struct(*CENSUS_QIDS), DISTINCT_RSD).cast("double").alias("raw_combinations"),
        F.approx_count_distinct(F.when(complete(lvl), F.struct(*lvl)), DISTINCT_RSD).cast("double").alias("level1_combinations"),
    )


def approx_class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """quantile, class_size of level-one equivalence class sizes (complete rows)."""
    labels = StoredTable(level_labels(standard_edges(spark, data_dir), GENERALIZATION_LEVEL))
    rows = recode(census(spark, data_dir).select(*CENSUS_QIDS, SENSITIVE), labels, CENSUS_QIDS)
    sizes = rows.filter(complete(CENSUS_QIDS + [SENSITIVE])).groupBy(*CENSUS_QIDS).agg(F.count(F.lit(1)).alias("size"))
    q = sizes.agg(F.percentile_approx("size", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("v").alias("class_size"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.class_size").cast("long").alias("class_size")
    )


def approx_qid_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, distinct_estimate of non-null raw values for the QIDs and district."""
    cols = CENSUS_QIDS + ["district"]
    est = census(spark, data_dir).agg(*[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in cols])
    return est.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("distinct_estimate")) for c in cols
    ])).alias("e")).select("e.attribute", "e.distinct_estimate")


def sampled_scores(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Specialization scores estimated from a seeded sample of the census.

    A hash of record_id and seed chooses the records, so the same ones are taken however the table is partitioned.
    Counts from the sample are scaled by 1 / fraction, so loss_estimate is in
    full-table rows and score_estimate is comparable with the exact score;
    entropies and gains are ratios and need no scaling.
    """
    edges = standard_edges(spark, data_dir)
    labels = StoredTable(identity_labels(edges))
    draw = F.pmod(F.xxhash64("record_id", F.lit(seed)), F.lit(1 << 32)) / (1 << 32)
    sample = census(spark, data_dir).filter(draw < fraction).select(*CENSUS_QIDS, SENSITIVE)
    counts = CandidateCounts(recode(sample, labels, CENSUS_QIDS), edges, CENSUS_QIDS, SENSITIVE)
    s = counts.specialization_scores()
    loss = F.col("loss") / F.lit(fraction)
    return s.select(
        "attribute", "node", F.lit(fraction).alias("sample_fraction"), "gain",
        loss.alias("loss_estimate"),
        F.when(F.col("loss") == 0, F.col("gain")).otherwise(F.col("gain") / loss).alias("score_estimate"),
    )
