"""Seeded synthetic census rows, generated on the executors.

Rows come from ``spark.range``; every value is a hash of (seed, column, row
id) reduced to its range, so the same seed and id give the same row on any
partitioning, and no row passes through the driver.  Value lists are the
leaf labels of the hierarchies, read from the small edge table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.draws import uniform_choice, uniform_int

# Education label of each education code, codes 1 to 16 in order.
EDUCATION_BY_CODE = [
    "No-Schooling", "Grades-1-4", "Grades-5-6", "Grades-7-8", "Grade-9", "Grade-10", "Grade-11",
    "Grade-12", "High-School", "College-No-Degree", "Associate-Vocational", "Associate-Academic",
    "Bachelor", "Master", "Professional", "Doctoral",
]
# Inclusive ranges of the uniformly drawn numeric columns.
RANGES = {
    "age": (17, 90),
    "fnlwgt": (12_285, 1_484_705),
    "capital_gain": (0, 99_999),
    "capital_loss": (0, 4_356),
    "hours_per_week": (1, 99),
}
INCOME_VALUES = ["<=50K", ">50K"]
SEX_VALUES = ["Male", "Female"]
# Attributes whose value lists also hold the text "null", as raw census files do.
WITH_NULL_TEXT = ("workclass", "native_country")
LIST_ATTRIBUTES = ("workclass", "marital_status", "occupation", "relationship", "race", "native_country")
YOUNG_AGE = 27
YOUNG_MAX_EDUCATION = 12

CENSUS_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
    "native_country", "income",
]
INDEPENDENT_COLUMNS = [
    "id", "age", "workclass", "fnlwgt", "marital_status", "occupation", "relationship", "race",
    "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
]


def value_lists(edges: DataFrame) -> dict[str, list[str]]:
    """Leaf labels per listed attribute, in path order, plus ``null`` where census files use it.

    ``edges`` is a small (local) hierarchy table, so this reads no data.
    """
    rows = edges.filter((F.col("n_children") == 0) & F.col("attribute").isin(list(LIST_ATTRIBUTES))).select(
        "attribute", "path", "node"
    ).collect()
    out: dict[str, list[tuple]] = {a: [] for a in LIST_ATTRIBUTES}
    for r in rows:
        out[r["attribute"]].append((list(r["path"]), r["node"]))
    lists = {a: [n for _, n in sorted(v)] for a, v in out.items()}
    for a in WITH_NULL_TEXT:
        lists[a] = lists[a] + ["null"]
    missing = [a for a, v in lists.items() if not v]
    if missing:
        raise ValueError(f"hierarchy has no leaves for {missing}")
    return lists


def independent_columns(ids: DataFrame, seed: int, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """id plus the columns drawn independently: ranges and value lists."""
    i = F.col("id")
    cols = {name: uniform_int(seed, name, i, lo, hi).alias(name) for name, (lo, hi) in RANGES.items()}
    for a in LIST_ATTRIBUTES:
        cols[a] = uniform_choice(seed, a, i, lists[a]).alias(a)
    cols["income"] = uniform_choice(seed, "income", i, INCOME_VALUES).alias("income")
    return ids.select(i.cast("long").alias("id"), *[cols[c] for c in INDEPENDENT_COLUMNS[1:]])


def dependent_columns(rows: DataFrame, seed: int) -> DataFrame:
    """Add education_num, education and sex by the census consistency rules.

    education_num is uniform in 1-12 below age 27 and in 1-16 otherwise;
    education is the code's label; Wife rows are Female, Husband rows Male,
    others either with equal chance.
    """
    i = F.col("id")
    top = F.when(F.col("age") < YOUNG_AGE, F.lit(YOUNG_MAX_EDUCATION)).otherwise(F.lit(len(EDUCATION_BY_CODE)))
    code = (F.lit(1) + F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("education_num"), i), top.cast("long"))).cast("int")
    labels = F.array(*[F.lit(v) for v in EDUCATION_BY_CODE])
    sex = (
        F.when(F.col("relationship") == "Wife", F.lit("Female"))
        .when(F.col("relationship") == "Husband", F.lit("Male"))
        .otherwise(uniform_choice(seed, "sex", i, SEX_VALUES))
    )
    with_code = rows.withColumn("education_num", code)
    return with_code.withColumn("education", F.element_at(labels, F.col("education_num"))).withColumn("sex", sex)


def synthetic_rows(spark: SparkSession, n: int, seed: int, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Exactly ``n`` typed rows: id 0..n-1 and the 15 census columns, no nulls."""
    ids = spark.range(0, int(max(n, 0)))
    return dependent_columns(independent_columns(ids, seed, lists), seed).select("id", *CENSUS_COLUMNS)


def append_after(synthetic: DataFrame, original: DataFrame) -> DataFrame:
    """Synthetic rows then original rows, matched by position, duplicates kept."""
    return synthetic.union(original)


def expand(df: DataFrame, target: int, seed: int, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Pad ``df`` (the 15 census columns) to exactly ``target`` rows.

    The input is counted, never trusted; a target at or below the count
    returns the input unchanged.
    """
    base = df.select(*CENSUS_COLUMNS)
    have = base.count()
    if target <= have:
        return base
    synth = synthetic_rows(df.sparkSession, target - have, seed, lists).drop("id")
    return append_after(synth, base)
