"""Candidate statistics and specialization scores.

For a node v of attribute a, n(v) counts the scored rows (sensitive value
non-null) whose a-value is v or lies below v, and n(v, s) those of them with
sensitive value s.  A score reads only n(v), n(v, s) and the same counts of
v's children, whatever the rest of the cut is, so one aggregation over the
data scores every node of every hierarchy:

1. unpivot the quasi-identifiers to (attribute, node, class, weight) and
   aggregate (map-side partial aggregation keeps hot values cheap);
2. join the small result to the node paths and explode each path, so a
   count reaches the node and all its ancestors;
3. everything after that works on tables with one row per node (and class).

Entropies and split sums are added in a fixed (sorted) order so equal scores
compare equal, which matters because ties decide the greedy order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable

# Gains closer to zero than this are rounding noise from subtracting two
# entropies of the same distribution and are set to exactly 0.
GAIN_EPSILON = 1e-12


def unpivot_nodes(
    nodes: DataFrame, qids: Sequence[str], sensitive: str, weight: str | None = None,
    attribute_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """(attribute, node, class, w) per scored row and quasi-identifier with a known node.

    ``nodes`` holds, per quasi-identifier column, the hierarchy node its value
    matched (null when unknown), as produced by recoding with identity labels.
    """
    attribute_of = dict(attribute_of or {})
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(attribute_of.get(q, q)).alias("attribute"), F.col(q).cast("string").alias("node"))
            for q in qids
        ])
    ).alias("p")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return (
        nodes.filter(F.col(sensitive).isNotNull())
        .select(pairs, F.col(sensitive).alias("class"), w.alias("w"))
        .select("p.attribute", "p.node", "class", "w")
        .filter(F.col("node").isNotNull())
    )


def _split() -> Column:
    """The weighted entropy of ``kids`` (ordinal, cn, ce), added in their order, for a node of ``n`` rows."""
    kids = F.coalesce("kids", F.array().cast("array<struct<ordinal:int,cn:bigint,ce:double>>"))
    return F.aggregate(kids, F.lit(0.0).cast("double"), lambda acc, k: acc + (k["cn"] / F.col("n")) * k["ce"]) + F.lit(0.0)


def _snapped(gain: Column) -> Column:
    return F.when(F.abs(gain) < F.lit(GAIN_EPSILON), F.lit(0.0)).otherwise(gain)


class CandidateCounts:
    """n(v, s) for every node and class, plus the derived counts and measures.

    Built from a table of matched nodes (see :func:`unpivot_nodes`); the one
    wide aggregation runs once and its small result is stored.  Everything else
    is a plan over that result and the tree, both of which have a row per node.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, qids: Sequence[str], sensitive: str,
        weight: str | None = None, attribute_of: Mapping[str, str] | None = None,
    ):
        self.edges = edges
        attribute_of = dict(attribute_of or {})
        self.attributes = [attribute_of.get(q, q) for q in qids]
        tree = edges.filter(F.col("attribute").isin(self.attributes))
        self._roll_up(unpivot_nodes(nodes, qids, sensitive, weight, attribute_of).groupBy("attribute", "node", "class").agg(F.sum("w").alias("n")), tree)

    @classmethod
    def of_values(cls, per_value: DataFrame, edges: DataFrame) -> CandidateCounts:
        """From rows counted already: attribute, node, class and n of the values that name a node."""
        made = cls.__new__(cls)
        made.edges = edges
        made._roll_up(per_value, edges)
        return made

    def _roll_up(self, per_value: DataFrame, tree: DataFrame) -> None:
        self.tree = tree
        paths = self.tree.filter(F.col("depth") > 0).select("attribute", "node", "path")
        rolled = per_value.join(paths, ["attribute", "node"]).select(
            "attribute", F.explode("path").alias("node"), "class", "n"
        )
        self._node_class = StoredTable(rolled.groupBy("attribute", "node", "class").agg(
            F.sum("n").cast("long").alias("n")
        )).df
        self._classes = self._node_class.select("class").distinct()

    # ---- counts -------------------------------------------------------
    def node_class_counts(self) -> DataFrame:
        """attribute, node, class, n for n(v, s) > 0."""
        return self._node_class.filter(F.col("n") > 0)

    def node_support(self) -> DataFrame:
        """attribute, node, n for every node of the trees (0 when none)."""
        sums = self._node_class.groupBy("attribute", "node").agg(F.sum("n").alias("n"))
        return self.tree.select("attribute", "node").join(sums, ["attribute", "node"], "left").select(
            "attribute", "node", F.coalesce("n", F.lit(0)).cast("long").alias("n"))

    def _children(self) -> DataFrame:
        return self.tree.filter(F.col("parent").isNotNull()).select(
            "attribute", F.col("parent").alias("node"), F.col("node").alias("child"), "ordinal"
        )

    def child_support(self) -> DataFrame:
        """attribute, node, child, n = n(child) for every interior node's children."""
        sup = self.node_support().select("attribute", F.col("node").alias("child"), "n")
        return self._children().join(sup, ["attribute", "child"], "left").select(
            "attribute", "node", "child", F.coalesce("n", F.lit(0)).cast("long").alias("n"))

    def child_class_counts(self) -> DataFrame:
        """attribute, node, child, class, n = n(child, class), zeros included for every class present."""
        classes = self._classes.agg(F.array_sort(F.collect_list("class")).alias("c")).scalar()
        grid = self._children().select("attribute", "node", "child", F.explode(classes).alias("class"))
        counts = self._node_class.select("attribute", F.col("node").alias("child"), "class", "n")
        return grid.join(counts, ["attribute", "child", "class"], "left").select(
            "attribute", "node", "child", "class", F.coalesce("n", F.lit(0)).cast("long").alias("n")
        )

    def candidate_stats(self) -> DataFrame:
        """All four count levels in one table, told apart by ``level``."""
        s = F.lit(None).cast("string")
        return (
            self.node_support().select(F.lit("node").alias("level"), "attribute", "node", s.alias("child"), s.alias("class"), "n")
            .unionByName(self.node_class_counts().select(F.lit("node_class").alias("level"), "attribute", "node", s.alias("child"), "class", "n"))
            .unionByName(self.child_support().select(F.lit("child").alias("level"), "attribute", "node", "child", s.alias("class"), "n"))
            .unionByName(self.child_class_counts().select(F.lit("child_class").alias("level"), "attribute", "node", "child", "class", "n"))
        )

    # ---- measures -----------------------------------------------------
    def node_entropy(self) -> DataFrame:
        """attribute, node, n, entropy = -sum p log2 p over the node's classes; nodes with n > 0."""
        g = self.node_class_counts().groupBy("attribute", "node").agg(
            F.sum("n").alias("n"), F.array_sort(F.collect_list("n")).alias("counts")
        )
        ent = F.aggregate(
            "counts", F.lit(0.0).cast("double"),
            lambda acc, x: acc - (x / F.col("n")) * F.log2(x / F.col("n")),
        )
        return g.select("attribute", "node", F.col("n").cast("long").alias("n"), (ent + F.lit(0.0)).alias("entropy"))

    def _interior(self) -> DataFrame:
        interior = self.tree.filter(F.col("n_children") > 0).select("attribute", "node")
        return interior.join(self.node_support(), ["attribute", "node"]).filter(F.col("n") > 0)

    def split_entropy(self) -> DataFrame:
        """attribute, node, split_entropy = sum over non-empty children n(c)/n(v) * I(c)."""
        ent = self.node_entropy().select("attribute", F.col("node").alias("child"), F.col("n").alias("cn"), F.col("entropy").alias("ce"))
        kids = self._children().join(ent, ["attribute", "child"])
        per = kids.groupBy("attribute", "node").agg(
            F.array_sort(F.collect_list(F.struct("ordinal", "cn", "ce"))).alias("kids")
        )
        v = self._interior().join(per, ["attribute", "node"], "left")
        return v.select("attribute", "node", _split().alias("split_entropy"))

    def information_gain(self) -> DataFrame:
        """attribute, node, gain = I(v) - split_entropy(v), |gain| < 1e-12 snapped to 0."""
        ent = self.node_entropy().select("attribute", "node", "entropy")
        raw = self.split_entropy().join(ent, ["attribute", "node"]).select(
            "attribute", "node", (F.col("entropy") - F.col("split_entropy")).alias("g")
        )
        return raw.select(
            "attribute", "node",
            _snapped(F.col("g")).alias("gain"),
        )

    def anonymity_loss(self) -> DataFrame:
        """attribute, node, n, loss = n(v) - smallest non-empty child's n (0 if none)."""
        kids = self.child_support().filter(F.col("n") > 0).groupBy("attribute", "node").agg(
            F.min("n").alias("m")
        )
        return self._interior().join(kids, ["attribute", "node"], "left").select(
            "attribute", "node", "n", (F.col("n") - F.coalesce("m", F.lit(0))).cast("long").alias("loss")
        )

    def specialization_scores(self) -> DataFrame:
        """attribute, node, gain, loss, score for interior nodes with n > 0.

        score = gain when loss is 0, otherwise gain / loss.
        """
        # One pass over the nodes: each is measured, then handed to its parent.
        place = self.tree.select("attribute", "node", "parent", "ordinal", "n_children")
        nodes = place.join(self.node_entropy(), ["attribute", "node"])
        kids = nodes.filter(F.col("parent").isNotNull()).groupBy("attribute", F.col("parent").alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("ordinal", F.col("n").alias("cn"), F.col("entropy").alias("ce")))).alias("kids"), F.min("n").alias("m"))
        j = nodes.filter(F.col("n_children") > 0).join(kids, ["attribute", "node"], "left")
        gain = _snapped(F.col("entropy") - _split())
        loss = (F.col("n") - F.coalesce("m", F.lit(0))).cast("long")
        scored = j.select("attribute", "node", gain.alias("gain"), loss.alias("loss"))
        score = F.when(F.col("loss") == 0, F.col("gain")).otherwise(F.col("gain") / F.col("loss"))
        return scored.select("attribute", "node", "gain", "loss", score.cast("double").alias("score"))
