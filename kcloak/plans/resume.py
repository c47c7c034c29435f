"""A search that persists every step and resumes after a stop.

Each completed step's trace row is written to its own small file under the
trace folder before the next step starts.  On restart the persisted rows are
read back, checked against the (deterministic) greedy order, and the search
continues with the next step, so it neither repeats nor skips a step and ends
where an uninterrupted run ends.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from kcloak.operators.search import InfeasibleError, SearchSpace, Step
from kcloak.plans.anonymization import census_space
from kcloak.plans.census import RELEASE_K, source_key
from kcloak.plans.workspace import job_folder

TRACE_SCHEMA = "step int, attribute string, node string, k bigint, accepted boolean"


class Interrupted(RuntimeError):
    """Raised when a run is told to stop after a number of steps."""


def read_trace(spark: SparkSession, trace_dir: str) -> list[Step]:
    try:
        rows = spark.read.schema(TRACE_SCHEMA).option("recursiveFileLookup", "true").parquet(trace_dir).collect()
    except AnalysisException:
        return []
    return sorted((Step(r["step"], r["attribute"], r["node"], 0.0, r["k"], r["accepted"]) for r in rows), key=lambda s: s.step)


def _persist(spark: SparkSession, trace_dir: str, s: Step) -> None:
    spark.createDataFrame([(s.step, s.attribute, s.node, s.k, s.accepted)], TRACE_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{trace_dir}/{s.step:06d}")


def resumable_search(space: SearchSpace, target_k: int, trace_dir: str, stop_after: int | None = None) -> list[Step]:
    """Run (or continue) the search for ``target_k`` with one persisted row per step.

    ``stop_after`` ends this run (raising :class:`Interrupted`) once that many
    new steps are persisted, as a stop would.
    """
    spark = space.spark
    k0 = space.initial_k
    if k0 is None or k0 < target_k:
        raise InfeasibleError(f"complete rows ({k0 or 0}) are fewer than k = {target_k}")
    done = read_trace(spark, trace_dir)
    order = space.order()
    for s, o in zip(done, order):
        if (s.step, s.attribute, s.node) != (o.step, o.attribute, o.node):
            raise ValueError(f"persisted step {s.step} does not match the greedy order")
    if k0 == target_k or (done and (done[-1].k <= target_k)):
        return done
    new = 0
    for o in order[len(done):]:
        k = space.k_at(o.step)
        step = Step(o.step, o.attribute, o.node, o.score, k, k >= target_k)
        _persist(spark, trace_dir, step)
        done.append(step)
        new += 1
        if k <= target_k:
            break
        if stop_after is not None and new >= stop_after:
            raise Interrupted(f"stopped after step {o.step}")
    return done


def resumed_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k = 100 search trace; a run that was stopped goes on after its last persisted step.

    The trace belongs to these rows, these hierarchies and this target.
    """
    trace_dir = f"{job_folder(spark, 'search_resume', source_key(spark, data_dir, 'census_records', 'taxonomy_docs'))}/k={RELEASE_K}"
    with closing(census_space(spark, data_dir)) as space:
        steps = resumable_search(space, RELEASE_K, trace_dir)
    return spark.createDataFrame([(s.step, s.attribute, s.node, s.k, s.accepted) for s in steps], TRACE_SCHEMA)
