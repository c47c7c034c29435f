"""Majority-label models on counted rows, which are made up for the tests."""

from kcloak.plans.models import majority_accuracy


def test_models_weigh_counted_rows(spark):
    counts = [("a", "u", True, 5), ("a", "v", True, 2), ("b", "v", True, 2), ("a", "u", False, 3), ("a", "v", False, 1), ("b", "v", False, 4), ("c", "u", False, 2)]
    found = majority_accuracy(spark.createDataFrame(counts, "x string, s string, train boolean, w long"), ["x"], "s").first()
    assert tuple(found) == (9, 10, 0.9, 0.5)


def test_models_without_test_rows(spark):
    found = majority_accuracy(spark.createDataFrame([("a", "u", True, 5)], "x string, s string, train boolean, w long"), ["x"], "s").first()
    assert tuple(found) == (5, 0, None, None)
