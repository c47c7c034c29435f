"""A search that also stops before some class gives its members' answer away.

k alone allows a class whose members all gave the same answer, and whoever is
known to be in it then has no secret left.  Here a cut counts only if, in every
class, no answer makes up more than a given share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.text import trim_controls
from kcloak.operators.measure import compress
from kcloak.operators.search import SearchSpace


def same_answer(sensitive: Column | str) -> Column:
    """Answers that differ only in outer spaces and control characters, or in one trailing full stop, are the same."""
    return F.regexp_replace(trim_controls(sensitive), r"\.\z", "")


class DiverseSpace(SearchSpace):
    """A search in which a cut that breaks the bound has a k of 0, and so ends the search like one below the target.

    ``most`` is the largest share of one answer that a class may have, in percent.
    """

    def __init__(self, df: DataFrame, edges: DataFrame, qids: Sequence[str], sensitive: str, most: int = 95):
        self.most = most
        super().__init__(df, edges, qids, sensitive)

    @property
    def initial_k(self) -> int | None:
        return self.k_at(0)

    def _measured(self, steps: Sequence[int]) -> DataFrame:
        tuples = self._at_step(steps[-1], self.sensitive_name).withColumn("answer", same_answer(self.sensitive_name))
        classes = compress(tuples, [*self.qids, "answer"], weight="w", out="w")
        answers = self._carried_back(classes, steps, "answer", "w").groupBy("at", *self.qids, "answer").agg(F.sum("w").alias("n"))
        sizes = answers.groupBy("at", *self.qids).agg(F.sum("n").alias("size"), F.max("n").alias("top"))
        within = F.min((100 * F.col("top") <= self.most * F.col("size")).cast("int"))
        return sizes.groupBy("at").agg((F.min("size") * within).alias("k"))
