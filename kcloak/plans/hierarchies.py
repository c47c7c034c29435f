"""Jobs over value hierarchies: flatten, list, validate, ingest, specialize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators import hierarchy as H
from kcloak.operators.search import initial_cut, specialize, tree_shapes
from kcloak.plans.census import CENSUS_QIDS, district_edges, standard_edges
from kcloak.plans.workspace import input_key, job_folder
from kcloak.sources.tables import read_table

# Specializations applied by the example cut job, in order.
EXAMPLE_SPECIALIZATIONS = [("native_country", "Any"), ("native_country", "Asia"), ("occupation", "Any")]


def standard_hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, node, parent, ordinal: one edge per node of the standard hierarchies."""
    return standard_edges(spark, data_dir).select("attribute", "node", "parent", "ordinal")


def standard_hierarchy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, node, n_children, is_leaf, depth for every node."""
    return H.node_table(standard_edges(spark, data_dir))


def standard_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, node, path, depth for every non-top node."""
    return H.path_table(standard_edges(spark, data_dir))


def district_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """node, path, depth, n_leaves for every non-root district node (validated edge list)."""
    e = district_edges(spark, data_dir)
    return H.path_table(e).join(H.leaf_counts(e), ["attribute", "node"]).select("node", "path", "depth", "n_leaves")


def hierarchy_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, valid, reason, attributes, nodes for every hierarchy document."""
    docs = read_table(spark, data_dir, "taxonomy_docs")
    return H.document_status(docs, H.flatten_documents(docs))


def ingest_hierarchies(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Parse every document, write valid trees to ``out_dir/edges`` and rejects to ``out_dir/rejected``.

    Returns the written edge table read back: doc_id, attribute, node, parent,
    ordinal, depth.  Reruns replace both outputs.
    """
    flat = StoredTable(H.flatten_documents(docs)).df
    status = StoredTable(H.document_status(docs, flat)).df
    edges = H.valid_edges(flat, status).select("doc_id", "attribute", "node", "parent", "ordinal", "depth")
    edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    status.filter(~F.col("valid")).select("doc_id", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/edges")


def hierarchy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of ``taxonomy_docs`` ingested into one edge table."""
    return ingest_hierarchies(spark, read_table(spark, data_dir, "taxonomy_docs"), job_folder(spark, "hierarchy_ingest", input_key(data_dir)))


def specialize_sequence(edges: DataFrame, qids, steps) -> list[tuple[str, str]]:
    """The cut list after applying ``steps`` to the all-top-nodes cut."""
    roots, children = tree_shapes(edges, qids)
    cut = initial_cut(roots, qids)
    for attribute, node in steps:
        cut = specialize(cut, children, attribute, node)
    return cut


def cut_frame(spark: SparkSession, cut) -> DataFrame:
    return spark.createDataFrame(
        [(a, n, i) for i, (a, n) in enumerate(cut)], "attribute string, node string, position int"
    )


def example_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """attribute, node, position of the cut after the example specializations."""
    edges = standard_edges(spark, data_dir)
    return cut_frame(spark, specialize_sequence(edges, CENSUS_QIDS, EXAMPLE_SPECIALIZATIONS))
