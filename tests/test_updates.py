"""Updates of a release: laws on the census, and statuses on rows made up for the test."""

from kcloak.plans import estimates, updates
from kcloak.plans.census import CENSUS_QIDS, census
from kcloak.plans.workspace import input_key, job_folder
from pyspark.sql import functions as F


def test_combinations_are_held_back_until_they_are_large_enough(spark):
    labels = spark.createDataFrame([(q, v, f"{v}*") for q in CENSUS_QIDS for v in "ab"], "attribute string, node string, label string")
    schema = ", ".join(f"{c} string" for c in [*CENSUS_QIDS, "income"])
    rows = [tuple("a" * 8) + ("low",)] * 2 + [tuple(" " + c for c in "a" * 8) + ("high",), tuple("b" * 8) + ("low",),
                                              tuple("a" * 8) + (None,), tuple("a" * 7) + ("?", "low")]
    got = updates.counted_by_status(spark.createDataFrame(rows, schema), labels, k=3).collect()
    assert {(r.education, r.sex, r.income, r.row_count, r.status) for r in got} == {
        ("a*", "a*", "low", 2, "published"), ("a*", "a*", "high", 1, "published"), ("b*", "b*", "low", 1, "held_back"),
        ("a*", "a*", None, 1, "suppressed"), ("a*", None, "low", 1, "suppressed")}


def test_update_keeps_the_first_release_and_counts_every_row(spark, small_dir):
    release = updates.release_update_job(spark, small_dir)
    first = sorted(release.collect())
    sizes = release.groupBy(*CENSUS_QIDS).agg(F.sum("row_count").alias("n"))
    assert sizes.agg(F.min("n")).first()[0] >= 100

    out = job_folder(spark, "release_update", input_key(small_dir))
    rows = census(spark, small_dir)
    assert spark.read.parquet(f"{out}/report").agg(F.sum("rows")).first()[0] == rows.count()
    early = updates.counted_by_status(rows.filter(F.col("received_at") < updates.FIRST_RELEASE_BEFORE), spark.read.parquet(f"{out}/labels"))
    before = early.filter("status = 'published'").groupBy(*CENSUS_QIDS).agg(F.sum("row_count").alias("was"))
    assert early.filter("status = 'held_back'").isEmpty()
    assert before.join(sizes, CENSUS_QIDS).filter("n >= was").count() == before.count() > 0
    assert sorted(updates.release_update_job(spark, small_dir).collect()) == first


def test_only_new_files_are_counted(spark, tmp_path, monkeypatch):
    labels = spark.createDataFrame([(q, v, f"{v}*") for q in CENSUS_QIDS for v in "abc"], "attribute string, node string, label string")
    schema = ", ".join(f"{c} string" for c in [*CENSUS_QIDS, "income"])
    table, folder, read = f"{tmp_path}/a table", f"{tmp_path}/tallies", []
    plain = updates.tallied
    monkeypatch.setattr(updates, "tallied", lambda rows, labels: read.append(rows.count()) or plain(rows, labels))

    def deliver(values, mode="append"):
        spark.createDataFrame([tuple(v * 8) + ("low",) for v in values], schema).coalesce(1).write.mode(mode).parquet(table)

    def found():
        rows = spark.read.parquet(table)
        counts = {(r.sex, r.row_count) for r in updates.tallied_to_date(rows, labels, folder).collect()}
        assert counts == {(r.sex, r.row_count) for r in plain(rows, labels).collect()}
        return counts

    deliver("aab")
    assert found() == found() == {("a*", 2), ("b*", 1)} and read == [3]
    deliver("bc?")
    assert found() == {("a*", 2), ("b*", 2), ("c*", 1), (None, 1)} and read == [3, 3]
    deliver("c", mode="overwrite")  # what was counted is gone
    assert found() == {("c*", 1)} and read == [3, 3, 1]


def test_sampled_scores_do_not_depend_on_partitions(spark, small_dir, tmp_path):
    census(spark, small_dir).repartition(5, "age").write.parquet(f"{tmp_path}/census_records.parquet")
    spark.read.parquet(f"{small_dir}/taxonomy_docs.parquet").write.parquet(f"{tmp_path}/taxonomy_docs.parquet")
    scores = [sorted(map(tuple, estimates.sampled_scores(spark, path).select("attribute", "node", "loss_estimate").collect())) for path in (small_dir, str(tmp_path))]
    assert scores[0] == scores[1] and len(scores[0]) > 10
