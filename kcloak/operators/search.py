"""Top-down specialization search for a k-anonymous cut.

The cut starts as the list of each quasi-identifier's top node, in
quasi-identifier order.  A step takes the cut node with the greatest
specialization score (ties go to the node later in the list), replaces it by
its children (appended at the end in document order) and measures k.  The
search stops after the first step whose k is at most the target; a last step
below the target is rolled back.  When no candidate is left the fully
specialized cut is returned.

How it runs on Spark:

* The data is read once and collapsed to distinct (matched node per
  quasi-identifier, sensitive value) tuples with a weight.  That compressed
  table is persisted; every later job reads it instead of the raw rows.
* Scores do not depend on the cut, so one aggregation scores every node
  (:class:`kcloak.operators.scoring.CandidateCounts`) and the whole greedy
  order follows from the scores and the tree shapes.  The order is planned on
  the driver from one score row per interior node; its size is bounded by
  the hierarchies, not by the data.
* Each step only splits classes and the set of complete rows is fixed, so k
  never rises along the order.  One job measures k under several cuts at
  once (each compressed tuple is expanded once per cut, then aggregated with
  a map-side partial phase); the search measures consecutive batches of
  steps, doubling the batch, until it reaches the stop.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.measure import complete, compress
from kcloak.operators.recode import identity_labels, label_at_step, recode, step_arrays
from kcloak.operators.scoring import CandidateCounts


# Steps measured by the first job of a search; later jobs double it.
FIRST_BATCH = 8


class InfeasibleError(ValueError):
    """The requested k cannot be reached: complete rows are fewer than k."""


@dataclass
class Step:
    step: int
    attribute: str
    node: str
    score: float
    k: int | None = None
    accepted: bool = True


@dataclass
class SearchOutcome:
    requested_k: int
    initial_k: int | None
    steps: list[Step] = field(default_factory=list)

    @property
    def accepted_steps(self) -> int:
        return sum(1 for s in self.steps if s.accepted)


def tree_shapes(edges: DataFrame, attributes: Sequence[str]):
    """(roots, children) of the given attributes, read from the small edge table."""
    rows = edges.filter(F.col("attribute").isin(list(attributes))).select(
        "attribute", "node", "parent", "ordinal"
    ).collect()
    roots = {}
    kids = defaultdict(list)
    for r in rows:
        if r["parent"] is None:
            roots[r["attribute"]] = r["node"]
        else:
            kids[(r["attribute"], r["parent"])].append((r["ordinal"], r["node"]))
    children = {key: [n for _, n in sorted(v)] for key, v in kids.items()}
    return roots, children


def initial_cut(roots: Mapping[str, str], attributes: Sequence[str]) -> list[tuple[str, str]]:
    missing = [a for a in attributes if a not in roots]
    if missing:
        raise ValueError(f"no hierarchy for {missing}")
    return [(a, roots[a]) for a in attributes]


def specialize(cut: list[tuple[str, str]], children: Mapping, attribute: str, node: str) -> list[tuple[str, str]]:
    """Replace ``node`` by its children, appended last; a node not in the cut or a leaf changes nothing."""
    key = (attribute, node)
    kids = children.get(key, [])
    if key not in cut or not kids:
        return list(cut)
    out = [c for c in cut if c != key]
    out.extend((attribute, k) for k in kids)
    return out


def greedy_order(scores: Mapping[tuple[str, str], float], roots, children, attributes: Sequence[str]) -> list[Step]:
    """The full greedy order: best-scoring cut node first, ties to the later list position."""
    # Children are appended at the end and nobody else moves, so a node's place among the others is the order in which
    # nodes came.  The heap gives the highest score, and of equal ones the latest.
    arrived = count()
    waiting = [(-scores[key], -next(arrived), key) for key in initial_cut(roots, attributes) if key in scores]
    heapify(waiting)
    order: list[Step] = []
    while waiting:
        score, _, key = heappop(waiting)
        order.append(Step(len(order) + 1, *key, -score))
        for child in children.get(key, []):
            if (below := (key[0], child)) in scores:
                heappush(waiting, (-scores[below], -next(arrived), below))
    return order


class SearchSpace:
    """The persisted, compressed input of a search, and the jobs that read it.

    ``df`` is the input table; ``qids`` its quasi-identifier columns (each with
    a tree in ``edges`` under the same name, or under ``attribute_of[q]``);
    ``sensitive`` the sensitive column; ``weight`` optionally names a column
    of row counts when ``df`` is already collapsed.  Raw values are matched to
    nodes with trimming, unless ``matched`` says that they are nodes already, rows
    are collapsed to weighted tuples and the result persisted.
    """

    def __init__(
        self, df: DataFrame, edges: DataFrame, qids: Sequence[str], sensitive: str,
        attribute_of: Mapping[str, str] | None = None, weight: str | None = None, matched: bool = False,
    ):
        self.spark: SparkSession = df.sparkSession
        self.qids = list(qids)
        self.sensitive = sensitive
        # A sensitive column that is also a quasi-identifier is carried, and released, under a name of its own.
        self.sensitive_name = f"sensitive_{sensitive}" if sensitive in self.qids else sensitive
        self.attribute_of = {q: (attribute_of or {}).get(q, q) for q in self.qids}
        self.attributes = [self.attribute_of[q] for q in self.qids]
        self.edges = edges.filter(F.col("attribute").isin(self.attributes))
        # Most raw rows differ before their values are matched, so they are collapsed once, after that.
        nodes = df.select(*self.qids, F.col(sensitive).alias(self.sensitive_name), *([weight] if weight else []))
        sensitive = self.sensitive_name
        if not matched:
            nodes = recode(nodes, identity_labels(self.edges), self.qids, self.attribute_of)
        self.compressed = compress(nodes, self.qids + [sensitive], weight=weight, out="w").persist(StorageLevel.MEMORY_AND_DISK)
        self.counts = CandidateCounts(self.compressed, self.edges, self.qids, sensitive, "w", self.attribute_of)
        tot = self.compressed.agg(
            F.coalesce(F.sum("w"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(complete(self.qids + [sensitive]), F.col("w"))), F.lit(0)).alias("complete"),
        ).first()
        self.total_rows = int(tot["rows"])
        self.complete_rows = int(tot["complete"])
        self._order: list[Step] | None = None
        self._arrays: StoredTable | None = None
        self._k: dict[int, int] = {}

    # ---- plan --------------------------------------------------------
    @property
    def initial_k(self) -> int | None:
        """k under the all-top-nodes cut: every complete row is in one class."""
        return self.complete_rows or None

    def order(self) -> list[Step]:
        if self._order is None:
            sc = self.counts.specialization_scores().select("attribute", "node", "score").collect()
            scores = {(r["attribute"], r["node"]): r["score"] for r in sc}
            roots, children = tree_shapes(self.edges, self.attributes)
            self._order = greedy_order(scores, roots, children, self.attributes)
        return self._order

    def order_frame(self) -> DataFrame:
        rows = [(s.step, s.attribute, s.node, float(s.score)) for s in self.order()]
        return self.spark.createDataFrame(rows, "step int, attribute string, node string, score double")

    def _step_arrays(self) -> StoredTable:
        if self._arrays is None:
            self._arrays = StoredTable(step_arrays(self.edges, self.order_frame()))
        return self._arrays

    def _relabelled(self, base: DataFrame, label) -> DataFrame:
        """``base`` with each quasi-identifier's node replaced by ``label(path, spec)`` of that node.

        The label is worked out once per node in the small table, never per row.  Top nodes are not in that
        table; they get null.
        """
        arr = self._step_arrays()
        out = base
        for i, q in enumerate(self.qids):
            side = arr.df.filter(F.col("attribute") == F.lit(self.attribute_of[q])).select(
                F.col("node").alias(f"__n{i}"), label(F.col("path"), F.col("spec")).alias(f"__l{i}"))
            out = out.join(side, F.col(q) == F.col(f"__n{i}"), "left")
        return out

    def _at_step(self, step: int, *keep: str, tuples: DataFrame | None = None) -> DataFrame:
        """Complete tuples with their labels under the cut after ``step``, the ``keep`` columns and the weight."""
        base = (self.compressed if tuples is None else tuples).filter(complete(self.qids + [self.sensitive_name]))
        out = self._relabelled(base, lambda path, spec: label_at_step(path, spec, F.lit(int(step))))
        return out.select(*[F.col(f"__l{i}").alias(q) for i, q in enumerate(self.qids)], *keep, "w")

    # ---- k probes ----------------------------------------------------
    def k_at_steps(self, steps: Sequence[int]) -> dict[int, int | None]:
        """k under the cut after each given step (0 = all top nodes), in one job."""
        want = sorted({int(s) for s in steps} - set(self._k))
        if want:
            got = {r["at"]: r["k"] for r in self._measured(want).collect()}
            for n, s in enumerate(want):
                self._k[s] = int(got[n]) if got.get(n) is not None else None
        return {int(s): self._k[int(s)] for s in steps}

    def _measured(self, steps: Sequence[int]) -> DataFrame:
        """at (position in ``steps``), k.

        Every cut refines the ones before it.  The tuples are therefore recoded and collapsed once, to the last
        of these cuts, and only the classes found there are carried back to the earlier ones.
        """
        classes = compress(self._at_step(steps[-1]), self.qids, weight="w", out="w")
        sizes = self._carried_back(classes, steps, "w").groupBy("at", *self.qids).agg(F.sum("w").alias("size"))
        return sizes.groupBy("at").agg(F.min("size").alias("k"))

    def _carried_back(self, classes: DataFrame, steps: Sequence[int], *keep: str) -> DataFrame:
        """Classes of the last of ``steps``, once for each of these steps, under the labels that they have there."""
        back = self._relabelled(classes, lambda path, spec: F.transform(F.lit(list(steps)), lambda step: label_at_step(path, spec, step)))
        # A class labelled with a top node has that label under every earlier cut too.
        return back.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))).alias("at")).select(
            "at", *[F.coalesce(F.get(f"__l{i}", F.col("at")), F.col(q)).alias(q) for i, q in enumerate(self.qids)], *keep)

    def k_at(self, step: int) -> int | None:
        return self.k_at_steps([step])[step]

    # ---- search ------------------------------------------------------
    def _begun(self, target_k: int) -> SearchOutcome:
        """The outcome before the first step."""
        if target_k is None or target_k < 1:
            raise ValueError("target k must be at least 1")
        k0 = self.initial_k
        if k0 is None or k0 < target_k:
            raise InfeasibleError(f"k is {k0 or 0} even under the most general labels, below {target_k}")
        return SearchOutcome(target_k, k0)

    def search(self, target_k: int) -> SearchOutcome:
        outcome = self._begun(target_k)
        if outcome.initial_k == target_k:
            return outcome
        order = self.order()
        n = len(order)
        if n == 0:
            return outcome
        # Measure consecutive batches of steps, doubling the batch each time:
        # every step up to the stop is measured once (the trace needs them
        # all) in about log2(stop / FIRST_BATCH) jobs.
        lo, batch, first = 1, FIRST_BATCH, None
        while lo <= n and first is None:
            hi = min(n, lo + batch - 1)
            ks = self.k_at_steps(range(lo, hi + 1))
            first = next((i for i in range(lo, hi + 1) if ks[i] <= target_k), None)
            lo, batch = hi + 1, batch * 2
        last = first if first is not None else n
        ks = self.k_at_steps(range(1, last + 1))
        for s in order[:last]:
            k = ks[s.step]
            rolled_back = first is not None and s.step == last and k < target_k
            outcome.steps.append(Step(s.step, s.attribute, s.node, s.score, k, not rolled_back))
        return outcome

    def trace_all(self) -> list[Step]:
        """The full greedy order with k after every step."""
        order = self.order()
        ks = self.k_at_steps([s.step for s in order]) if order else {}
        return [Step(s.step, s.attribute, s.node, s.score, ks[s.step], True) for s in order]

    # ---- outputs -----------------------------------------------------
    def release(self, step: int) -> DataFrame:
        """Weighted release under the cut after ``step``: labels, sensitive value, row_count."""
        found = self._at_step(step, self.sensitive_name)
        return compress(found, self.qids + [self.sensitive_name], weight="w")

    def levels_lost(self, step: int) -> DataFrame:
        """attribute, published_rows, levels_lost, avg_levels_lost: how far labels lie above the rows' own nodes."""
        def lost(path, spec):
            return F.size(path) - F.array_position(path, label_at_step(path, spec, F.lit(int(step))))

        base = self._relabelled(self.compressed.filter(complete(self.qids + [self.sensitive_name])), lost)
        sums = base.agg(F.sum("w").alias("rows"), *[F.sum(F.col(f"__l{i}") * F.col("w")).alias(f"__s{i}") for i in range(len(self.qids))])
        each = F.inline(F.array(*[F.struct(F.lit(q).alias("attribute"), F.coalesce("rows", F.lit(0)).alias("published_rows"),
                                           F.coalesce(f"__s{i}", F.lit(0)).cast("long").alias("levels_lost")) for i, q in enumerate(self.qids)]))
        return sums.select(each).withColumn("avg_levels_lost", F.try_divide("levels_lost", "published_rows"))

    def cut_label_table(self, step: int) -> StoredTable:
        """attribute, node, label under the cut after ``step`` (for row-level recoding)."""
        arr = self._step_arrays()
        return StoredTable(arr.df.select(
            "attribute", "node", label_at_step(F.col("path"), F.col("spec"), F.lit(int(step))).alias("label")
        ))

    def release_rows(self, df: DataFrame, step: int, keep: Sequence[str]) -> DataFrame:
        """Row-level release: ``keep`` columns, labels and the sensitive value; suppressed rows dropped."""
        labels = self.cut_label_table(step)
        rows = df.select(*keep, *[q for q in self.qids if q not in keep], F.col(self.sensitive).alias(self.sensitive_name))
        rec = recode(rows, labels, self.qids, self.attribute_of)
        return rec.filter(complete(self.qids + [self.sensitive_name])).select(*keep, *self.qids, self.sensitive_name)

    def report(self, outcome: SearchOutcome, release: DataFrame) -> DataFrame:
        """One-row run summary, measured again on the release."""
        classes = release.groupBy(*self.qids).agg(F.sum("row_count").alias("size"))
        return classes.agg(
            F.min("size").cast("long").alias("final_k"),
            F.count(F.lit(1)).cast("long").alias("n_classes"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("published_rows"),
        ).select(
            F.lit(outcome.requested_k).cast("long").alias("requested_k"),
            F.lit(outcome.initial_k).cast("long").alias("initial_k"),
            "final_k",
            F.lit(outcome.accepted_steps).cast("int").alias("steps"),
            "n_classes",
            (F.lit(self.total_rows) - F.col("published_rows")).cast("long").alias("suppressed_rows"),
            "published_rows",
        )

    def close(self) -> None:
        self.compressed.unpersist()


def trace_frame(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    """step, attribute, node, k, accepted as a DataFrame."""
    rows = [(s.step, s.attribute, s.node, s.k, s.accepted) for s in steps]
    return spark.createDataFrame(rows, "step int, attribute string, node string, k bigint, accepted boolean")
