"""What a release gives away and what it costs, and generalization within chosen subtrees."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.functions.text import trim_controls
from kcloak.operators.hierarchy import subtree_path_table
from kcloak.operators.recode import recode, subtree_labels
from kcloak.plans.anonymization import ROW_KEYS, anonymize_table, census_space
from kcloak.plans.census import CENSUS_QIDS, RELEASE_K, SENSITIVE, census, standard_edges

SUBTREES = {"education": "Tertiary", "occupation": "Blue-Collar", "native_country": "Europe"}


def answer_diversity(release: DataFrame, qids: list[str], sensitive: str) -> DataFrame:
    """Per released class: its size, its number of distinct answers and the share of the most frequent one.

    Answers that differ only in outer spaces or one trailing full stop are the same.
    """
    answer = F.regexp_replace(trim_controls(sensitive), r"\.\z", "")
    counts = release.groupBy(*qids, answer.alias("__answer")).agg(F.sum("row_count").alias("n"))
    return counts.groupBy(*qids).agg(F.sum("n").cast("long").alias("class_size"), F.count("*").alias("answers"),
                                     (F.max("n") / F.sum("n")).alias("top_share"))


def release_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the k = 100 release with the diversity of their incomes; one answer gives everybody away."""
    return answer_diversity(anonymize_table(spark, data_dir), CENSUS_QIDS, SENSITIVE)


def release_utility_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy levels that the k = 100 release gave up, per quasi-identifier."""
    space = census_space(spark, data_dir)
    return space.levels_lost(space.search(RELEASE_K).accepted_steps)


def subtree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path from every interior hierarchy node to each node below it."""
    return subtree_path_table(standard_edges(spark, data_dir))


def subtree_ancestors(spark: SparkSession, data_dir: str, starts: Mapping[str, str] = SUBTREES, level: int = 1) -> DataFrame:
    """Census values generalized within the chosen subtrees; values outside them have no label."""
    labels = StoredTable(subtree_labels(standard_edges(spark, data_dir), starts, level))
    return recode(census(spark, data_dir).select(*ROW_KEYS, *starts), labels, list(starts)).select(*ROW_KEYS, *starts)
