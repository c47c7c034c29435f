"""Releases of the census that promise more than k rows per class, or publish more columns."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.functions.lineage import materialize
from kcloak.operators.diversity import DiverseSpace
from kcloak.operators.intervals import as_leaves, interval_edges
from kcloak.operators.lattice import most_detailed_levels
from kcloak.operators.measure import compress
from kcloak.operators.partition import as_ranges, partitioned
from kcloak.operators.people import PeopleSpace
from kcloak.operators.search import SearchSpace
from kcloak.plans.census import CENSUS_QIDS, RELEASE_K, SENSITIVE, census, current_census, standard_edges
from kcloak.plans.measures import answer_diversity
from kcloak.plans.workspace import input_key, job_folder, publish
from kcloak.sources.tables import read_table

NUMBERS = ["age", "hours_per_week"]
ANSWERS = ["age", "capital_gain", "capital_loss", "hours_per_week"]


def publish_search(space: SearchSpace, k: int, folder: str, more=lambda release, report: report) -> DataFrame:
    """Search for ``k``, publish the release and its report in ``folder`` and return the release.

    ``more(release, report)`` may add columns to the report.
    """
    with closing(space):
        outcome = space.search(k)
        return publish(space.spark, folder, space.release(outcome.accepted_steps),
                       lambda release: more(release, space.report(outcome, release)))


def with_person(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the ``person`` of each record; a record that is linked to nobody is a person of its own."""
    linked = links.select(F.col("record_id").alias("linked"), "person_id")
    person = F.struct("person_id", F.when(F.col("person_id").isNull(), F.col("record_id")).alias("record_id"))
    return rows.join(linked, F.col("record_id") == F.col("linked"), "left").withColumn("person", person).drop("linked", "person_id")


def census_people_release(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """The current census under labels that at least ``k`` different people share; repeat interviews count once."""
    rows = with_person(current_census(spark, data_dir, [*CENSUS_QIDS, SENSITIVE]), read_table(spark, data_dir, "person_links"))
    space = PeopleSpace(rows, standard_edges(spark, data_dir), CENSUS_QIDS, SENSITIVE, "person")
    return publish_search(space, k, job_folder(spark, "people_release", input_key(data_dir)))


def census_diverse_release(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """The current census under labels that at least ``k`` rows share, no more than 95% of them with the same income."""
    rows = current_census(spark, data_dir, [*CENSUS_QIDS, SENSITIVE])
    space = DiverseSpace(rows, standard_edges(spark, data_dir), CENSUS_QIDS, SENSITIVE)

    def with_top_share(release: DataFrame, report: DataFrame) -> DataFrame:
        top = answer_diversity(release, CENSUS_QIDS, SENSITIVE).agg(F.max("top_share")).first()[0]
        return report.withColumn("top_share", F.lit(top).cast("double"))

    return publish_search(space, k, job_folder(spark, "diverse_release", input_key(data_dir)), with_top_share)


def anonymize_with_numbers(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """The weighted release with age and weekly hours as further quasi-identifiers, generalized to intervals."""
    rows = census(spark, data_dir)
    standard = standard_edges(spark, data_dir).filter(~F.col("attribute").isin(NUMBERS))
    edges = StoredTable(standard.unionByName(interval_edges(rows, NUMBERS))).df
    space = SearchSpace(as_leaves(rows, NUMBERS), edges, CENSUS_QIDS + NUMBERS, SENSITIVE)
    release = publish_search(space, k, job_folder(spark, "release_with_numbers", input_key(data_dir)))
    return release.select(*CENSUS_QIDS, *NUMBERS, SENSITIVE, "row_count")


def census_interval_release(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """The numeric answers of the current census with income, as ranges that at least ``k`` rows share."""
    # Current rows are found once; parts and the report are made from their counts.
    rows = materialize(compress(current_census(spark, data_dir, [*ANSWERS, SENSITIVE]), [*ANSWERS, SENSITIVE], out="rows"))
    release = as_ranges(partitioned(rows, ANSWERS, SENSITIVE, k, weight="rows"), ANSWERS, SENSITIVE)
    total = rows.agg(F.sum("rows")).first()[0]

    def report(release: DataFrame) -> DataFrame:
        parts = release.groupBy(*[c for c in release.columns if c not in (SENSITIVE, "row_count")]).agg(F.sum("row_count").alias("size"))
        return parts.agg(F.count("*").alias("parts"), F.min("size").alias("smallest_part"), (F.lit(total) - F.sum("size")).alias("suppressed_rows"))

    return publish(spark, job_folder(spark, "interval_release", input_key(data_dir)), release, report)


def full_domain_search(spark: SparkSession, data_dir: str, k: int = RELEASE_K) -> DataFrame:
    """Every most detailed combination of hierarchy levels at which the census, as delivered, is still ``k``-anonymous."""
    return most_detailed_levels(census(spark, data_dir), standard_edges(spark, data_dir), CENSUS_QIDS, SENSITIVE, k)
