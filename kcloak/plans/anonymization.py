"""Anonymization jobs over the census: recode, measure, score, search, release."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.functions.text import trim_controls
from kcloak.operators.measure import (
    class_size_histogram, complete, compress, equivalence_classes, k_summary, with_row_ids,
)
from kcloak.operators.recode import cut_labels, identity_labels, level_labels, recode
from kcloak.operators.scoring import CandidateCounts
from kcloak.operators.search import InfeasibleError, SearchSpace, trace_frame
from kcloak.plans.census import (
    CENSUS_QIDS, RELEASE_K, SENSITIVE, census, current_census, standard_edges, with_district,
)
from kcloak.plans.hierarchies import EXAMPLE_SPECIALIZATIONS, cut_frame, specialize_sequence
from kcloak.plans.workspace import input_key, job_folder

GENERALIZATION_LEVEL = 1
ROW_KEYS = ["record_id", "received_at"]
SWEEP_TARGETS = [2, 5, 10, 20, 50, 100, 250, 1000]


# ---- projection, lookup and recoding ----------------------------------
def project_quasi_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight quasi-identifiers and income of every census row, unchanged."""
    return census(spark, data_dir).select(*CENSUS_QIDS, SENSITIVE)


def level_ancestors(spark: SparkSession, data_dir: str, level: int = GENERALIZATION_LEVEL) -> DataFrame:
    """record_id, received_at, attribute, value, label: every QID cell with its ancestor at ``level``."""
    labels = StoredTable(level_labels(standard_edges(spark, data_dir), level))
    cells = census(spark, data_dir).select(
        *ROW_KEYS,
        F.explode(F.array(*[F.struct(F.lit(q).alias("attribute"), F.col(q).alias("value")) for q in CENSUS_QIDS])).alias("c"),
    ).select(*ROW_KEYS, "c.attribute", "c.value")
    side = labels.df.select(F.col("attribute").alias("__a"), F.col("node").alias("__n"), "label")
    j = cells.join(side, (F.col("attribute") == F.col("__a")) & (trim_controls("value") == F.col("__n")), "left")
    return j.select(*ROW_KEYS, "attribute", "value", "label")


def generalize_census_to_level(spark: SparkSession, data_dir: str, level: int = GENERALIZATION_LEVEL) -> DataFrame:
    """record_id, received_at, the eight QIDs at hierarchy ``level``, income as delivered."""
    labels = StoredTable(level_labels(standard_edges(spark, data_dir), level))
    rows = census(spark, data_dir).select(*ROW_KEYS, *CENSUS_QIDS, SENSITIVE)
    return recode(rows, labels, CENSUS_QIDS).select(*ROW_KEYS, *CENSUS_QIDS, SENSITIVE)


def complete_generalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 generalized rows with every label and income present."""
    return generalize_census_to_level(spark, data_dir).filter(complete(CENSUS_QIDS + [SENSITIVE]))


def compressed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw (eight QIDs, income) combinations with row_count."""
    return compress(census(spark, data_dir), CENSUS_QIDS + [SENSITIVE])


def rebalanced_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted raw tuples of the census, each with a unique row_id, hash-partitioned on it."""
    return with_row_ids(compressed_census(spark, data_dir))


def example_cut_labels(spark: SparkSession, data_dir: str):
    edges = standard_edges(spark, data_dir)
    cut = specialize_sequence(edges, CENSUS_QIDS, EXAMPLE_SPECIALIZATIONS)
    return StoredTable(cut_labels(edges, cut_frame(spark, cut)))


def generalize_census_to_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, received_at, QIDs recoded to the example cut, income as delivered."""
    rows = census(spark, data_dir).select(*ROW_KEYS, *CENSUS_QIDS, SENSITIVE)
    return recode(rows, example_cut_labels(spark, data_dir), CENSUS_QIDS).select(*ROW_KEYS, *CENSUS_QIDS, SENSITIVE)


def census_equivalence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-row class sizes under the example cut."""
    return equivalence_classes(generalize_census_to_cut(spark, data_dir), CENSUS_QIDS, SENSITIVE)


def census_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k, classes and complete_rows under the example cut."""
    return k_summary(census_equivalence_classes(spark, data_dir))


def feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """requested_k, initial_k, status for targets 1, 100, initial_k and initial_k + 1."""
    labels = StoredTable(identity_labels(standard_edges(spark, data_dir)))
    nodes = recode(census(spark, data_dir).select(*CENSUS_QIDS, SENSITIVE), labels, CENSUS_QIDS)
    # Under the all-top-nodes cut every complete row is in one class.
    k0 = nodes.filter(complete(CENSUS_QIDS + [SENSITIVE])).agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 0, F.col("n")).cast("long").alias("k")
    )
    targets = k0.select(F.explode(F.array(
        F.lit(1).cast("long"), F.lit(RELEASE_K).cast("long"), F.col("k"), F.col("k") + 1
    )).alias("requested_k"), F.col("k").alias("initial_k")).filter(F.col("requested_k").isNotNull())
    status = (
        F.when(F.col("initial_k").isNull() | (F.col("initial_k") < F.col("requested_k")), "infeasible")
        .when(F.col("initial_k") == F.col("requested_k"), "done")
        .otherwise("search")
    )
    return targets.select("requested_k", "initial_k", status.alias("status")).dropDuplicates(["requested_k"])


# ---- candidate statistics and scores ------------------------------------
def census_counts(spark: SparkSession, data_dir: str) -> CandidateCounts:
    edges = standard_edges(spark, data_dir)
    labels = identity_labels(edges)
    nodes = recode(census(spark, data_dir).select(*CENSUS_QIDS, SENSITIVE), labels, CENSUS_QIDS)
    return CandidateCounts(nodes, edges, CENSUS_QIDS, SENSITIVE)


def node_support(spark, data_dir):
    """attribute, node, n: scored rows at or below every node."""
    return census_counts(spark, data_dir).node_support()


def node_class_counts(spark, data_dir):
    """attribute, node, class, n: scored rows at or below each node per income value (n > 0)."""
    return census_counts(spark, data_dir).node_class_counts()


def child_support(spark, data_dir):
    """attribute, node, child, n for every child of every interior node."""
    return census_counts(spark, data_dir).child_support()


def child_class_counts(spark, data_dir):
    """attribute, node, child, class, n with zeros for every income value present."""
    return census_counts(spark, data_dir).child_class_counts()


def candidate_stats(spark, data_dir):
    """All four count levels in one result."""
    return census_counts(spark, data_dir).candidate_stats()


def node_entropy(spark, data_dir):
    """attribute, node, n, entropy of income at or below every non-empty node."""
    return census_counts(spark, data_dir).node_entropy()


def split_entropy(spark, data_dir):
    """attribute, node, split_entropy for every non-empty interior node."""
    return census_counts(spark, data_dir).split_entropy()


def information_gain(spark, data_dir):
    """attribute, node, gain for every non-empty interior node."""
    return census_counts(spark, data_dir).information_gain()


def anonymity_loss(spark, data_dir):
    """attribute, node, n, loss for every non-empty interior node."""
    return census_counts(spark, data_dir).anonymity_loss()


def specialization_score(spark, data_dir):
    """attribute, node, gain, loss, score for every non-empty interior node."""
    return census_counts(spark, data_dir).specialization_scores()


# ---- search and release --------------------------------------------------
def census_space(spark: SparkSession, data_dir: str, df: DataFrame | None = None) -> SearchSpace:
    rows = census(spark, data_dir) if df is None else df
    return SearchSpace(rows, standard_edges(spark, data_dir), CENSUS_QIDS, SENSITIVE)


def best_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, node, score of the best candidate at the all-top-nodes cut (no row if none)."""
    with closing(census_space(spark, data_dir)) as space:
        first = space.order()[:1]
        return spark.createDataFrame([(s.attribute, s.node, float(s.score)) for s in first],
                                     "attribute string, node string, score double")


def specialization_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, node, k_before, k_after for the first greedy step."""
    with closing(census_space(spark, data_dir)) as space:
        first = space.order()[:1]
        rows = [(s.attribute, s.node, space.initial_k, space.k_at(1)) for s in first]
        return spark.createDataFrame(rows, "attribute string, node string, k_before bigint, k_after bigint")


def anonymization_search(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """step, attribute, node, k, accepted of the search for ``k``."""
    with closing(census_space(spark, data_dir)) as space:
        return trace_frame(spark, space.search(k).steps)


def greedy_order_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """step, attribute, node, score, k for the full greedy order."""
    with closing(census_space(spark, data_dir)) as space:
        rows = [(s.step, s.attribute, s.node, float(s.score), s.k) for s in space.trace_all()]
        return spark.createDataFrame(rows, "step int, attribute string, node string, score double, k bigint")


def k_by_target_sweep(spark: SparkSession, data_dir: str, targets: Sequence[int] = SWEEP_TARGETS) -> DataFrame:
    """requested_k, status, steps, final_k for each target; probes are shared across targets."""
    with closing(census_space(spark, data_dir)) as space:
        rows = []
        for t in targets:
            try:
                out = space.search(t)
            except InfeasibleError:
                rows.append((t, "infeasible", None, None))
                continue
            rows.append((t, "done", out.accepted_steps, space.k_at(out.accepted_steps)))
        return spark.createDataFrame(rows, "requested_k bigint, status string, steps int, final_k bigint")


def anonymize(space: SearchSpace, k: int):
    """Run the search and return (outcome, weighted release, report)."""
    outcome = space.search(k)
    release = space.release(outcome.accepted_steps)
    return outcome, release, space.report(outcome, release)


def anonymize_table(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """Weighted release of the census (as given) under the search's final cut."""
    return anonymize(census_space(spark, data_dir), k)[1]


def anonymization_report(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """One-row summary of the census anonymization."""
    return anonymize(census_space(spark, data_dir), k)[2]


def release_histogram(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """class_size, classes, rows of the released classes."""
    return class_size_histogram(anonymize_table(spark, data_dir, k), CENSUS_QIDS)


def release_rows(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """record_id, received_at, labels, income for every published census row."""
    space = census_space(spark, data_dir)
    outcome = space.search(k)
    return space.release_rows(census(spark, data_dir), outcome.accepted_steps, ROW_KEYS)


def anonymize_with_district(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """Weighted release with district as a ninth quasi-identifier."""
    qids = CENSUS_QIDS + ["district"]
    space = SearchSpace(census(spark, data_dir), with_district(spark, data_dir), qids, SENSITIVE)
    return anonymize(space, k)[1]


def release_census(spark: SparkSession, df: DataFrame, edges: DataFrame, out_dir: str, k: int = RELEASE_K,
                   qids: Sequence[str] = CENSUS_QIDS, sensitive: str = SENSITIVE) -> DataFrame:
    """Anonymize ``df`` and write ``out_dir/release`` and ``out_dir/report`` (replacing earlier runs).

    Raises :class:`InfeasibleError` when complete rows are fewer than k.
    Returns the written release read back.
    """
    space = SearchSpace(df, edges, qids, sensitive)
    try:
        _, release, report = anonymize(space, k)
        release.write.mode("overwrite").parquet(f"{out_dir}/release")
        report.write.mode("overwrite").parquet(f"{out_dir}/report")
    finally:
        space.close()
    return spark.read.parquet(f"{out_dir}/release")


def census_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the current census (latest delivery per record) at k = 100, with a report."""
    edges = standard_edges(spark, data_dir)
    current = current_census(spark, data_dir, CENSUS_QIDS + [SENSITIVE])
    return release_census(spark, current, edges, job_folder(spark, "census_release", input_key(data_dir)))

