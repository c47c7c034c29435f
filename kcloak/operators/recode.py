"""Generalization: replace quasi-identifier values by hierarchy labels.

A value is looked up by trimming leading and trailing characters of code 0 to
32 and matching a node label exactly (case included).  The top node of a tree
counts as unknown, as does any value found in no node; both, and nulls, get a
null label.  Interior labels are valid values.

All recoding is global: a label table maps every node of a tree to the label
it publishes under, and the data is joined to that table once per
quasi-identifier.  Label tables have one row per hierarchy node and are read
from stored files, whose size tells Spark whether to broadcast them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.functions.text import trim_controls


# Separates attribute and label in composite lookup keys (never part of a label).
_SEP = "\u001f"


def lookup_table(edges: DataFrame) -> DataFrame:
    """attribute, node, path, depth for nodes a value may match (not top nodes)."""
    return edges.filter(F.col("depth") > 0).select("attribute", "node", "path", "depth")


def level_labels(edges: DataFrame, level: int) -> DataFrame:
    """attribute, node, label: the ancestor at depth ``level``, or the node itself when shallower."""
    if level < 0:
        raise ValueError("level must be >= 0")
    return lookup_table(edges).select(
        "attribute",
        "node",
        F.element_at("path", F.least(F.lit(level), F.col("depth")) + F.lit(1)).alias("label"),
    )


def subtree_labels(edges: DataFrame, starts: Mapping[str, str], level: int) -> DataFrame:
    """attribute, node, label for nodes strictly below their attribute's start node.

    ``starts`` maps attributes to start nodes.  The label is the node ``level`` steps below the start node on
    the way to the value's node, or the value's node itself when that is nearer.
    """
    if level < 0:
        raise ValueError("level must be >= 0")
    at = F.coalesce(*[F.when(F.col("attribute") == a, F.array_position("path", s)) for a, s in starts.items()]).cast("int")
    below = lookup_table(edges).withColumn("at", at).filter((F.col("at") > 0) & (F.col("at") < F.size("path")))
    return below.select("attribute", "node", F.element_at("path", F.least(F.col("at") + level, F.size("path"))).alias("label"))


def identity_labels(edges: DataFrame) -> DataFrame:
    """attribute, node, label = node: maps a raw value to the node it names."""
    return lookup_table(edges).select("attribute", "node", F.col("node").alias("label"))


def cut_labels(edges: DataFrame, cut: DataFrame) -> DataFrame:
    """attribute, node, label under a cut (a table of attribute, node).

    The label is the cut node on the path from the top node to the value's
    node (the node included); when none lies on it, because the value is an
    interior label whose node was specialized away, the node itself.
    """
    c = cut.select("attribute", F.col("node").alias("cut_node"), F.lit(True).alias("in_cut"))
    exploded = lookup_table(edges).select("attribute", "node", F.posexplode("path").alias("pos", "cut_node"))
    hits = exploded.join(c, ["attribute", "cut_node"]).groupBy("attribute", "node").agg(
        F.min_by("cut_node", "pos").alias("label")
    )
    return lookup_table(edges).join(hits, ["attribute", "node"], "left").select(
        "attribute", "node", F.coalesce("label", "node").alias("label")
    )


def step_arrays(edges: DataFrame, order: DataFrame) -> DataFrame:
    """attribute, node, path, spec: for every value node, when each path node is specialized.

    ``order`` lists specializations as (attribute, node, step), steps from 1.
    ``spec[j]`` is the step at which ``path[j]`` is specialized, null if never.
    Under the cut after step i the label of a node is ``path[c]`` where c is
    the number of path nodes specialized by step i, capped at the node itself
    (see :func:`label_at_step`).
    """
    o = order.select("attribute", F.col("node").alias("pnode"), F.col("step").cast("int").alias("step"))
    exploded = lookup_table(edges).select("attribute", "node", "path", F.posexplode("path").alias("pos", "pnode"))
    joined = exploded.join(o, ["attribute", "pnode"], "left")
    return joined.groupBy("attribute", "node", "path").agg(
        F.array_sort(F.collect_list(F.struct("pos", "step"))).alias("ps")
    ).select("attribute", "node", "path", F.transform("ps", lambda s: s["step"]).alias("spec"))


def label_at_step(path, spec, step):
    """Label expression for a node given its path/spec arrays and a step column."""
    done = F.size(F.filter(spec, lambda s: s <= step))
    return F.element_at(path, F.least(done, F.size(path) - F.lit(1)) + F.lit(1))


def recode(
    df: DataFrame,
    labels: StoredTable | DataFrame,
    columns: Sequence[str],
    attribute_of: Mapping[str, str] | None = None,
    trim: bool = True,
    suffix: str = "",
) -> DataFrame:
    """Replace each column in ``columns`` by its label from ``labels``.

    ``labels`` holds (attribute, node, label); store it first if it takes more than a projection to make.  Each column is matched against
    its attribute's rows (``attribute_of`` maps column to attribute, default
    the same name) after control-trimming (``trim``).  Unmatched and null
    values get a null label.  With ``suffix`` the label goes to a new column
    ``<column><suffix>`` and the original column stays.
    """
    attribute_of = dict(attribute_of or {})
    # Every column joins the same table on one composite key (attribute, unit
    # separator, node), so the planner builds and broadcasts it once and
    # reuses it for all the lookups.
    labels = labels.df if isinstance(labels, StoredTable) else labels
    table = labels.select(F.concat("attribute", F.lit(_SEP), "node").alias("key"), "label")
    out = df
    for i, c in enumerate(columns):
        attr = attribute_of.get(c, c)
        side = table.alias(f"__t{i}")
        probe = trim_controls(F.col(c)) if trim else F.col(c)
        tmp = f"__lv{i}"
        out = out.withColumn(tmp, F.concat(F.lit(attr + _SEP), probe)).join(
            side, F.col(tmp) == F.col(f"__t{i}.key"), "left"
        )
        target = f"{c}{suffix}" if suffix else c
        out = out.withColumn(target, F.col(f"__t{i}.label")).drop(tmp).drop(F.col(f"__t{i}.key")).drop(F.col(f"__t{i}.label"))
    return out
