"""Value hierarchies as tables.

A hierarchy (taxonomy) is kept as an edge table with one row per node:

    attribute STRING, node STRING, parent STRING, ordinal INT,
    depth INT, path ARRAY<STRING>, n_children INT

``parent`` is null for the attribute's top node, ``ordinal`` is the node's
position among its siblings (0 for the top node), ``path`` runs from the top
node down to the node itself.  Labels are unique only within one attribute,
so every join keys on (attribute, node).

Hierarchies arrive either as nested JSON documents (``{"parent": label,
"leaves": [child nodes]}`` per node, one tree per attribute) or as a plain
edge list.  Both are flattened with DataFrame operations: JSON one nesting
level per pass with ``from_json`` + ``posexplode``, edge lists one depth per
pass with a join.  The number of passes is the tree depth, not the data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable


# The label's own JSON type is kept, since only text can be a label.
NODE_JSON_SCHEMA = "struct<parent:variant,leaves:array<string>>"
TREES_JSON_SCHEMA = "map<string,string>"

# Nesting levels parsed per pass before checking whether any node is left.
LEVELS_PER_PASS = 6

EDGE_COLUMNS = ["attribute", "node", "parent", "ordinal", "depth", "path", "n_children"]


# Text in single quotes is not JSON.
_STRICT = {"allowSingleQuotes": "false"}


class HierarchyError(ValueError):
    """A hierarchy is missing, does not parse, or is not a tree."""


def trees_of(body: Column | str) -> Column:
    """Attribute name to tree (as JSON) of a document body; null unless it is one JSON object and nothing else.

    The parser stops at the end of the first value and ignores what follows.  Put into a list and into an
    object, a body with something after its first value breaks at least one of them.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{TREES_JSON_SCHEMA}>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"struct<body:{TREES_JSON_SCHEMA}>", _STRICT)
    return F.when((F.size(listed) == 1) & named["body"].isNotNull(), F.get(listed, F.lit(0)))


def flatten_documents(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """Flatten JSON hierarchy documents into one row per node, at any depth.

    Returns ``doc_id`` plus :data:`EDGE_COLUMNS` and ``well_formed``, false for
    a node whose JSON is not ``{"parent": string, "leaves": [...]}``.  A
    document whose body is not a JSON object contributes no rows; see
    :func:`document_status`.
    """
    trees = docs.select(
        F.col(id_col).alias("doc_id"), trees_of(body_col).alias("trees")
    )
    frontier = trees.select("doc_id", F.explode("trees").alias("attribute", "js")).select(
        "doc_id",
        "attribute",
        "js",
        F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("ordinal"),
        F.lit(0).alias("depth"),
        F.array().cast("array<string>").alias("path"),
    )
    levels = []
    while True:
        # Unroll a few levels per emptiness check: a level below the deepest
        # node is an empty, cheap projection, while every check is a job.
        for _ in range(LEVELS_PER_PASS):
            parsed = frontier.withColumn("n", F.from_json("js", NODE_JSON_SCHEMA, _STRICT)).withColumn(
                "label", F.when(F.schema_of_variant("n.parent") == "STRING", F.try_variant_get("n.parent", "$", "string")))
            level = parsed.select(
                "doc_id",
                "attribute",
                F.col("label").alias("node"),
                "parent",
                F.col("ordinal").cast("int").alias("ordinal"),
                F.col("depth").cast("int").alias("depth"),
                F.concat("path", F.array("label")).alias("path"),
                F.coalesce(F.size("n.leaves"), F.lit(0)).cast("int").alias("n_children"),
                (F.col("label").isNotNull() & F.col("n.leaves").isNotNull()).alias("well_formed"),
                F.col("n.leaves").alias("leaves"),
            )
            levels.append(level)
            frontier = level.filter("well_formed").select(
                "doc_id",
                "attribute",
                F.posexplode("leaves").alias("ordinal", "js"),
                F.col("node").alias("parent"),
                (F.col("depth") + 1).alias("depth"),
                "path",
            )
        if frontier.isEmpty():
            break
    return reduce(DataFrame.unionByName, levels).drop("leaves")


def document_status(docs: DataFrame, flat: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """One row per document: doc_id, valid, reason, attributes, nodes.

    reason is ``unparseable`` when the body is not a JSON object of trees,
    else ``duplicate_label`` when a label repeats within one tree (exact
    comparison), else null.
    """
    parsed = docs.select(
        F.col(id_col).alias("doc_id"),
        trees_of(body_col).isNotNull().alias("parsed"),
    )
    dup = (
        flat.groupBy("doc_id", "attribute", "node")
        .count()
        .groupBy("doc_id")
        .agg(F.max(F.col("count") > 1).alias("has_duplicate"))
    )
    shape = flat.groupBy("doc_id").agg(
        F.min(F.col("well_formed").cast("int")).alias("all_well_formed"),
        F.countDistinct("attribute").cast("int").alias("attributes"),
        F.count(F.lit(1)).cast("int").alias("nodes"),
    )
    j = parsed.join(shape, "doc_id", "left").join(dup, "doc_id", "left")
    unparseable = ~F.col("parsed") | (F.coalesce(F.col("all_well_formed"), F.lit(1)) == 0)
    reason = (
        F.when(unparseable, F.lit("unparseable"))
        .when(F.coalesce(F.col("has_duplicate"), F.lit(False)), F.lit("duplicate_label"))
        .otherwise(F.lit(None).cast("string"))
    )
    return j.select(
        "doc_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(unparseable, None).otherwise(F.coalesce("attributes", F.lit(0))).cast("int").alias("attributes"),
        F.when(unparseable, None).otherwise(F.coalesce("nodes", F.lit(0))).cast("int").alias("nodes"),
    )


def valid_edges(flat: DataFrame, status: DataFrame) -> DataFrame:
    """Nodes of the valid documents only, with doc_id."""
    ok = status.filter("valid").select("doc_id")
    return flat.join(ok, "doc_id", "left_semi").select("doc_id", *EDGE_COLUMNS)


def latest_document(docs: DataFrame, name: str) -> DataFrame:
    """The row of ``docs`` with the highest version among those named ``name``."""
    return docs.filter(F.col("name") == F.lit(name)).orderBy(F.col("version").desc()).limit(1)


def check_tree_rows(rows) -> None:
    """Raise :class:`HierarchyError` unless flattened node rows form valid trees."""
    if not rows:
        raise HierarchyError("hierarchy document is missing, unparseable or has no trees")
    seen = set()
    for r in rows:
        if not r["well_formed"]:
            raise HierarchyError(f"hierarchy document {r['doc_id']} is unparseable")
        key = (r["doc_id"], r["attribute"], r["node"])
        if key in seen:
            raise HierarchyError(f"hierarchy document {r['doc_id']} repeats label {r['node']!r} in {r['attribute']}")
        seen.add(key)


def document_hierarchy(docs: DataFrame) -> DataFrame:
    """Validate the given (already selected) documents and return their edges.

    Raises :class:`HierarchyError` when no document is given, a body does not
    parse, or a label repeats within one tree.  The documents and the
    flattened nodes are small and kept local (see
    :class:`kcloak.functions.joins.StoredTable`), so parsing runs as a couple
    of single-stage jobs and every later step plans against a flat relation.
    """
    local_docs = StoredTable(docs.select("doc_id", "body")).df
    bad_body = local_docs.filter(trees_of("body").isNull()).select("doc_id").collect()
    if bad_body:
        raise HierarchyError(f"hierarchy document {bad_body[0]['doc_id']} is unparseable")
    flat = StoredTable(flatten_documents(local_docs))
    check_tree_rows(flat.df.collect())
    return flat.df.select(*EDGE_COLUMNS)


def named_hierarchy(docs: DataFrame, name: str) -> DataFrame:
    """Edges of the latest version of the hierarchy set ``name``, validated."""
    return document_hierarchy(latest_document(docs, name))


def edge_list_hierarchy(edges: DataFrame, attribute: str | None = None) -> DataFrame:
    """Validate an edge list and compute depth, path and child counts.

    ``edges`` has columns node, parent, ordinal (and optionally attribute).
    The list must have exactly one node with a null parent, no node twice,
    every parent present as a node, and no cycle; otherwise
    :class:`HierarchyError` is raised.  Paths are built one depth per pass by
    joining the frontier to its children, so a cycle shows up as nodes that
    are never reached from the root.
    """
    attr = F.lit(attribute) if attribute is not None else F.col("attribute")
    e = edges.select(
        attr.alias("attribute"), "node", "parent", F.col("ordinal").cast("int").alias("ordinal")
    )
    e = StoredTable(e).df
    counts = e.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("attribute", "node").alias("distinct_nodes"),
        F.sum(F.col("parent").isNull().cast("int")).alias("roots"),
        F.countDistinct("attribute").alias("attributes"),
    ).first()
    if counts["n"] == 0:
        raise HierarchyError("empty edge list")
    if counts["roots"] != counts["attributes"] or counts["attributes"] != 1:
        raise HierarchyError(f"edge list must have exactly one root, found {counts['roots']}")
    if counts["distinct_nodes"] != counts["n"]:
        raise HierarchyError("edge list names a node twice")
    nodes = e.select("attribute", F.col("node").alias("parent"))
    orphans = e.filter(F.col("parent").isNotNull()).join(nodes, ["attribute", "parent"], "left_anti")
    if not orphans.isEmpty():
        raise HierarchyError("edge list has a parent that is not a node")

    child_counts = e.filter(F.col("parent").isNotNull()).groupBy("attribute", "parent").agg(
        F.count(F.lit(1)).cast("int").alias("n_children")
    )
    level = e.filter(F.col("parent").isNull()).select(
        "attribute", "node", "parent", F.lit(0).alias("ordinal"), F.lit(0).alias("depth"),
        F.array("node").alias("path"),
    )
    levels = [level]
    reached = level.count()
    children = e.filter(F.col("parent").isNotNull())
    while True:
        front = level.select("attribute", F.col("node").alias("parent"), F.col("depth").alias("pdepth"),
                             F.col("path").alias("ppath"))
        level = children.join(front, ["attribute", "parent"]).select(
            "attribute", "node", "parent", "ordinal", (F.col("pdepth") + 1).alias("depth"),
            F.concat("ppath", F.array("node")).alias("path"),
        )
        level = StoredTable(level).df
        n = level.count()
        if n == 0:
            break
        levels.append(level)
        reached += n
    if reached != counts["n"]:
        raise HierarchyError("edge list has a cycle: some nodes are not reachable from the root")
    out = reduce(DataFrame.unionByName, levels)
    out = out.join(child_counts.withColumnRenamed("parent", "node"), ["attribute", "node"], "left")
    return StoredTable(out.select(
        "attribute", "node", "parent", "ordinal", "depth", "path",
        F.coalesce("n_children", F.lit(0)).cast("int").alias("n_children"),
    )).df


def node_table(edges: DataFrame) -> DataFrame:
    """attribute, node, n_children, is_leaf, depth for every node."""
    return edges.select(
        "attribute", "node", "n_children", (F.col("n_children") == 0).alias("is_leaf"), "depth"
    )


def path_table(edges: DataFrame) -> DataFrame:
    """attribute, node, path, depth for every node that is not a top node."""
    return edges.filter(F.col("depth") > 0).select("attribute", "node", "path", "depth")


def leaf_counts(edges: DataFrame) -> DataFrame:
    """attribute, node, n_leaves: leaves at or below each node (1 for a leaf)."""
    leaves = edges.filter(F.col("n_children") == 0).select("attribute", F.explode("path").alias("node"))
    counted = leaves.groupBy("attribute", "node").agg(F.count(F.lit(1)).alias("n_leaves"))
    return edges.select("attribute", "node").join(counted, ["attribute", "node"], "left").select(
        "attribute", "node", F.coalesce("n_leaves", F.lit(0)).cast("long").alias("n_leaves")
    )


def subtree_path_table(edges: DataFrame) -> DataFrame:
    """attribute, start, node, path, depth: the path from every interior node to each node below it."""
    steps = edges.select("attribute", "node", "path", F.explode(F.sequence(F.lit(1), F.col("depth") + 1)).alias("at"))
    below = steps.filter(F.col("at") <= F.size("path") - 1)
    return below.select(
        "attribute", F.element_at("path", F.col("at")).alias("start"), "node",
        F.slice("path", F.col("at"), F.size("path")).alias("path"), (F.size("path") - F.col("at")).cast("int").alias("depth"),
    )
