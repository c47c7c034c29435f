"""k counted in people: every released class covers enough different persons, not just rows.

A person may have many records, so people cannot be added up over classes the
way rows can: two classes may hold the same person.  Records are therefore first
collapsed to (matched nodes, sensitive value, person), with nodes as numbers, and
dealt out by person once.  Every task then finds the classes of its own people, and
only the number of people in each class is added up across tasks.

k never rises along the order of steps, so the search goes ahead in growing strides
and then halves the gap; it measures few of the steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.measure import complete, compress
from kcloak.operators.recode import lookup_table, recode
from kcloak.operators.search import FIRST_BATCH, SearchOutcome, SearchSpace, Step

# Class numbers stay below this; quasi-identifiers that would go beyond it start another number.
WORD_LIMIT = 1 << 62


class PeopleSpace(SearchSpace):
    """A search whose k is the smallest number of distinct persons in a class.

    ``person`` names a column that identifies a row's person.  It may be of any type; nulls are one person.
    Scores still count rows.
    """

    def __init__(self, df: DataFrame, edges: DataFrame, qids: Sequence[str], sensitive: str, person: str):
        if sensitive in qids:
            raise ValueError("the sensitive column cannot be a quasi-identifier here")
        self._nodes = defaultdict(list)
        for r in lookup_table(edges).filter(F.col("attribute").isin(list(qids))).select("attribute", "node").collect():
            self._nodes[r["attribute"]].append(r["node"])
        numbers = [(q, node, n) for q, nodes in self._nodes.items() for n, node in enumerate(nodes)]
        labels = StoredTable(df.sparkSession.createDataFrame(numbers, "attribute string, node string, label int"))
        rows = recode(df.select(*qids, sensitive, F.struct(person).alias("person")), labels, qids)
        self.records = compress(rows, [*qids, sensitive, "person"], out="w").repartition("person").persist(StorageLevel.MEMORY_AND_DISK)
        named = self.records.select(*[self._named(q, self._nodes[q]).alias(q) for q in qids], sensitive, "w")
        super().__init__(named, edges, qids, sensitive, weight="w", matched=True)
        self._whole = self.records.filter(complete([*qids, sensitive]))
        self._people = self._whole.select("person").distinct().count()
        self._paths: dict = {}

    @staticmethod
    def _named(qid: str, values: Sequence) -> Column:
        """The one of ``values`` that belongs to a row's node."""
        return F.get(F.array(*map(F.lit, values)), F.col(qid))

    @property
    def initial_k(self) -> int | None:
        """All complete rows are one class under the top nodes, so k is the number of their people."""
        return self._people or None

    def _labels(self, qid: str, step: int) -> list[str]:
        """The label of every node of ``qid`` under the cut after ``step``."""
        if not self._paths:
            self._paths = {(r["attribute"], r["node"]): (r["path"], r["spec"]) for r in self._step_arrays().df.collect()}
        found = [self._paths[qid, node] for node in self._nodes[qid]]
        return [path[min(sum(s is not None and s <= step for s in spec), len(path) - 1)] for path, spec in found]

    def _class(self, step: int) -> Column:
        """The numbers that stand for a row's class under the cut after ``step``."""
        words, size = [F.lit(0).cast("long")], 1
        for q in self.qids:
            names = self._labels(q, step)
            number = {name: n for n, name in enumerate(dict.fromkeys(names))}
            below = len(self._nodes[q]) or 1
            if size * below >= WORD_LIMIT:
                words.append(F.lit(0).cast("long"))
                size = 1
            size *= below
            words[-1] = words[-1] * below + self._named(q, [number[name] for name in names])
        return F.struct(*[w.alias(f"k{n}") for n, w in enumerate(words)])

    def _measured(self, steps: Sequence[int]) -> DataFrame:
        each = self._whole.select("person", F.posexplode(F.array(*[self._class(step) for step in steps])).alias("at", "class"))
        people = each.select("person", "at", "class.*").distinct()
        sizes = people.groupBy([c for c in people.columns if c != "person"]).agg(F.count("*").alias("people"))
        return sizes.groupBy("at").agg(F.min("people").alias("k"))

    def search(self, target_k: int) -> SearchOutcome:
        """As for rows; steps between those measured have no k."""
        outcome, order = self._begun(target_k), self.order()
        if outcome.initial_k == target_k or not order:
            return outcome
        low, high = 0, None
        while low < len(order) if high is None else high - low > 1:
            step = min(len(order), max(FIRST_BATCH, 2 * low)) if high is None else (low + high) // 2
            if self.k_at(step) > target_k:
                low = step
            else:
                high = step
        for s in order[:high or len(order)]:
            outcome.steps.append(Step(s.step, s.attribute, s.node, s.score, self._k.get(s.step), s.step != high or self.k_at(high) == target_k))
        return outcome

    def release(self, step: int) -> DataFrame:
        """The weighted release with ``people`` of each row and ``class_people`` of its whole label combination."""
        found = self._whole.select(*[self._named(q, self._labels(q, step)).alias(q) for q in self.qids], self.sensitive_name, "person", "w")
        each = found.groupBy(*self.qids, self.sensitive_name, "person").agg(F.sum("w").alias("w"))
        rows = each.groupBy(*self.qids, self.sensitive_name).agg(
            F.sum("w").cast("long").alias("row_count"), F.count("*").alias("people"))
        whole = each.select(*self.qids, "person").distinct().groupBy(*self.qids).agg(F.count("*").alias("class_people"))
        return rows.join(whole, self.qids).select(*self.qids, self.sensitive_name, "row_count", "people", "class_people")

    def report(self, outcome: SearchOutcome, release: DataFrame) -> DataFrame:
        """The run summary, with ``final_k`` in people."""
        return super().report(outcome, release).withColumn("final_k", F.lit(release.agg(F.min("class_people")).first()[0]).cast("long"))

    def close(self) -> None:
        super().close()
        self.records.unpersist()
