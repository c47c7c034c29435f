"""DuckDB SQL stating what some jobs return, over the input tables as views.

The tests run each statement in DuckDB over the same Parquet tables
(registered as views under their table names) and compare the result with
the Spark job.  The statements are written independently of the Spark code:
hierarchies are flattened with a recursive query over the JSON documents, and
lookups use DuckDB's own regular expressions.
"""

from __future__ import annotations

# Quasi-identifiers in search order.
_QIDS = ["education", "marital_status", "occupation", "native_country", "workclass", "relationship", "race", "sex"]


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


# Every node of the latest census-standard document: attribute, node, parent,
# ordinal, depth, path (top node first), n_children.
STANDARD_TREE_CTE = """
WITH RECURSIVE doc AS (
  SELECT body FROM taxonomy_docs WHERE name = 'census-standard' ORDER BY version DESC LIMIT 1
), walk(attribute, js, node, parent, ordinal, depth, path) AS (
  SELECT e.key, e.value, json_extract_string(e.value, '$.parent'), NULL::VARCHAR, 0, 0,
         [json_extract_string(e.value, '$.parent')]
  FROM doc, json_each(doc.body) e
  UNION ALL
  SELECT w.attribute, c.value, json_extract_string(c.value, '$.parent'), w.node, CAST(c.key AS INTEGER), w.depth + 1,
         list_append(w.path, json_extract_string(c.value, '$.parent'))
  FROM walk w, json_each(w.js, '$.leaves') c
), tree AS (
  SELECT attribute, node, parent, CAST(ordinal AS INTEGER) AS ordinal, CAST(depth AS INTEGER) AS depth, path,
         CAST(json_array_length(js, '$.leaves') AS INTEGER) AS n_children
  FROM walk
), lookup AS (
  SELECT attribute, node, path, depth FROM tree WHERE depth > 0
)"""

TAXONOMY_EDGES = STANDARD_TREE_CTE + """
SELECT attribute, node, parent, ordinal FROM tree"""

TAXONOMY_NODES = STANDARD_TREE_CTE + """
SELECT attribute, node, n_children, n_children = 0 AS is_leaf, depth FROM tree"""

TAXONOMY_PATHS = STANDARD_TREE_CTE + """
SELECT attribute, node, path, depth FROM lookup"""

_CELLS = "SELECT * FROM (SELECT record_id, received_at, " + ", ".join(_QIDS) + \
    " FROM census_records) UNPIVOT INCLUDE NULLS (value FOR attribute IN (" + ", ".join(_QIDS) + "))"

LEVEL_ONE_ANCESTORS = STANDARD_TREE_CTE + f"""
SELECT c.record_id, c.received_at, c.attribute, c.value, l.path[least(1, l.depth) + 1] AS label
FROM ({_CELLS}) c
LEFT JOIN lookup l ON l.attribute = c.attribute AND l.node = {_trim('c.value')}"""


def _level_one_row_sql() -> str:
    joins = "\n".join(
        f"LEFT JOIN lookup l{i} ON l{i}.attribute = '{q}' AND l{i}.node = {_trim('r.' + q)}"
        for i, q in enumerate(_QIDS)
    )
    cols = ", ".join(f"l{i}.path[least(1, l{i}.depth) + 1] AS {q}" for i, q in enumerate(_QIDS))
    return f"SELECT r.record_id, r.received_at, {cols}, r.income FROM census_records r\n{joins}"


GENERALIZED_TO_LEVEL_ONE = STANDARD_TREE_CTE + "\n" + _level_one_row_sql()

COMPLETE_LEVEL_ONE_ROWS = STANDARD_TREE_CTE + "\nSELECT * FROM (" + _level_one_row_sql() + ") g WHERE " + \
    " AND ".join(f"{c} IS NOT NULL" for c in _QIDS + ["income"])

QUASI_IDENTIFIER_PROJECTION = "SELECT " + ", ".join(_QIDS) + ", income FROM census_records"

RAW_TUPLE_COUNTS = "SELECT " + ", ".join(_QIDS) + ", income, count(*) AS row_count FROM census_records GROUP BY ALL"

# Scored rows: income present; each QID value counts at its node and every ancestor.
_NODE_CLASS = STANDARD_TREE_CTE + f""", scored AS (
  SELECT attribute, value, income FROM (SELECT {", ".join(_QIDS)}, income FROM census_records WHERE income IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN ({", ".join(_QIDS)}))
), node_class AS (
  SELECT s.attribute, unnest(l.path) AS node, s.income AS class
  FROM scored s JOIN lookup l ON l.attribute = s.attribute AND l.node = {_trim('s.value')}
), nc AS (
  SELECT attribute, node, class, CAST(count(*) AS BIGINT) AS n FROM node_class GROUP BY ALL
), ns AS (
  SELECT t.attribute, t.node, CAST(coalesce(sum(nc.n), 0) AS BIGINT) AS n
  FROM tree t LEFT JOIN nc ON nc.attribute = t.attribute AND nc.node = t.node GROUP BY ALL
)"""

NODE_SUPPORT = _NODE_CLASS + "\nSELECT attribute, node, n FROM ns"

NODE_CLASS_COUNTS = _NODE_CLASS + "\nSELECT attribute, node, class, n FROM nc"

CHILD_SUPPORT = _NODE_CLASS + """
SELECT t.attribute, t.parent AS node, t.node AS child, ns.n
FROM tree t JOIN ns ON ns.attribute = t.attribute AND ns.node = t.node
WHERE t.parent IS NOT NULL"""

CHILD_CLASS_COUNTS = _NODE_CLASS + """
SELECT t.attribute, t.parent AS node, t.node AS child, c.class, CAST(coalesce(nc.n, 0) AS BIGINT) AS n
FROM tree t CROSS JOIN (SELECT DISTINCT income AS class FROM census_records WHERE income IS NOT NULL) c
LEFT JOIN nc ON nc.attribute = t.attribute AND nc.node = t.node AND nc.class = c.class
WHERE t.parent IS NOT NULL"""

QID_PROFILE = STANDARD_TREE_CTE + f""", cells AS (
  SELECT attribute, value FROM (SELECT {", ".join(_QIDS)} FROM census_records)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN ({", ".join(_QIDS)}))
)
SELECT c.attribute,
       CAST(count(DISTINCT c.value) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (WHERE c.value IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.value IS NOT NULL AND l.node IS NULL) AS BIGINT) AS unknown_rows,
       CAST(count(*) FILTER (WHERE c.value <> {_trim('c.value')}) AS BIGINT) AS padded_rows,
       CAST(count(*) AS BIGINT) AS rows
FROM cells c LEFT JOIN lookup l ON l.attribute = c.attribute AND l.node = {_trim('c.value')}
GROUP BY c.attribute"""

TAXONOMY_COVERAGE = STANDARD_TREE_CTE + f""", cells AS (
  SELECT attribute, value, CAST(count(*) AS BIGINT) AS rows FROM (
    UNPIVOT (SELECT {", ".join(_QIDS)} FROM census_records) ON {", ".join(_QIDS)} INTO NAME attribute VALUE value)
  GROUP BY ALL
)
SELECT c.attribute, c.value, c.rows,
       EXISTS (SELECT 1 FROM tree t WHERE t.attribute = c.attribute AND lower(t.node) = lower({_trim('c.value')})) AS case_match
FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.attribute = c.attribute AND l.node = {_trim('c.value')})"""

VALUE_NORMALIZATION_AUDIT = STANDARD_TREE_CTE + f""", cells AS (
  SELECT attribute, value, CAST(count(*) AS BIGINT) AS rows FROM (
    UNPIVOT (SELECT {", ".join(_QIDS)} FROM census_records) ON {", ".join(_QIDS)} INTO NAME attribute VALUE value)
  GROUP BY ALL
)
SELECT c.attribute, c.value, t.node AS label, c.rows
FROM cells c JOIN tree t ON t.attribute = c.attribute AND t.node = {_trim('c.value')}
WHERE c.value <> {_trim('c.value')}"""


def _suppression_sql() -> str:
    joins = "\n".join(
        f"LEFT JOIN lookup l{i} ON l{i}.attribute = '{q}' AND l{i}.node = {_trim('r.' + q)}" for i, q in enumerate(_QIDS)
    )
    reason = "CASE " + " ".join(
        f"WHEN r.{q} IS NULL THEN 'null_value' WHEN l{i}.node IS NULL THEN 'unknown_value'" for i, q in enumerate(_QIDS)
    ) + " WHEN r.income IS NULL THEN 'null_class' END"
    attribute = "CASE " + " ".join(f"WHEN r.{q} IS NULL OR l{i}.node IS NULL THEN '{q}'" for i, q in enumerate(_QIDS)) + " END"
    return (
        f"SELECT reason, attribute, CAST(count(*) AS BIGINT) AS rows FROM (SELECT {reason} AS reason, {attribute} AS attribute "
        f"FROM census_records r\n{joins}) WHERE reason IS NOT NULL GROUP BY ALL"
    )


SUPPRESSED_ROWS_BY_REASON = STANDARD_TREE_CTE + "\n" + _suppression_sql()

_EDU = ["No-Schooling", "Grades-1-4", "Grades-5-6", "Grades-7-8", "Grade-9", "Grade-10", "Grade-11", "Grade-12",
        "High-School", "College-No-Degree", "Associate-Vocational", "Associate-Academic", "Bachelor", "Master",
        "Professional", "Doctoral"]

CENSUS_RULE_VIOLATIONS = f"""
WITH r AS (
  SELECT {_trim('relationship')} AS rel, {_trim('sex')} AS sex, {_trim('education')} AS edu, age, education_num AS code
  FROM census_records
), counts AS (
  SELECT
    count(*) FILTER (WHERE rel = 'Wife' AND sex <> 'Female') AS wife_sex,
    count(*) FILTER (WHERE rel = 'Husband' AND sex <> 'Male') AS husband_sex,
    count(*) FILTER (WHERE age < 27 AND code > 12) AS young_education,
    count(*) FILTER (WHERE edu IS NOT NULL AND code IS NOT NULL AND
      (code NOT BETWEEN 1 AND 16 OR edu <> {"[" + ", ".join(repr(v) for v in _EDU) + "]"}[code])) AS education_label
  FROM r
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (UNPIVOT counts ON wife_sex, husband_sex, young_education, education_label
  INTO NAME rule VALUE rows)"""

EXACT_DUPLICATE_ROWS = """
SELECT record_id, received_at, CAST(count(*) AS BIGINT) AS copies FROM census_records
GROUP BY record_id, received_at HAVING count(*) > 1"""

CURRENT_RECORDS = """
SELECT * FROM (SELECT DISTINCT * FROM census_records)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1"""

FEASIBILITY = STANDARD_TREE_CTE + """, k0 AS (
  SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) AS BIGINT) END AS k FROM (""" + _level_one_row_sql() + """) g
  WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _QIDS + ["income"]) + """
), targets AS (
  SELECT DISTINCT t AS requested_k, k AS initial_k FROM k0, unnest([1, 100, k, k + 1]) u(t) WHERE t IS NOT NULL
)
SELECT CAST(requested_k AS BIGINT) AS requested_k, initial_k,
       CASE WHEN initial_k IS NULL OR initial_k < requested_k THEN 'infeasible'
            WHEN initial_k = requested_k THEN 'done' ELSE 'search' END AS status
FROM targets"""

DISTRICT_PATHS = """
WITH RECURSIVE walk(node, path, depth) AS (
  SELECT node, [node], 0 FROM district_edges WHERE parent IS NULL
  UNION ALL
  SELECT e.node, list_append(w.path, e.node), w.depth + 1 FROM walk w JOIN district_edges e ON e.parent = w.node
), leaves AS (
  SELECT node FROM district_edges d WHERE NOT EXISTS (SELECT 1 FROM district_edges c WHERE c.parent = d.node)
), leaf_paths AS (
  SELECT unnest(w.path) AS node FROM walk w JOIN leaves l ON l.node = w.node
)
SELECT w.node, w.path, CAST(w.depth AS INTEGER) AS depth,
       CAST((SELECT count(*) FROM leaf_paths p WHERE p.node = w.node) AS BIGINT) AS n_leaves
FROM walk w WHERE w.depth > 0"""

# Brute force: for every arrival day, all rows received on or before it.
STREAM_K_MONITOR = STANDARD_TREE_CTE + """, g AS (""" + _level_one_row_sql() + """
), flagged AS (
  SELECT CAST(received_at AS DATE) AS day, """ + ", ".join(_QIDS) + """,
         (""" + " AND ".join(f"{c} IS NOT NULL" for c in _QIDS + ["income"]) + """) AS complete
  FROM g
), days AS (SELECT DISTINCT day AS d FROM flagged
), totals AS (
  SELECT d, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS complete_rows
  FROM days JOIN flagged ON flagged.day <= d GROUP BY d
), sizes AS (
  SELECT d, count(*) AS n FROM days JOIN flagged ON flagged.day <= d WHERE complete
  GROUP BY d, """ + ", ".join(_QIDS) + """
), k AS (SELECT d, CAST(min(n) AS BIGINT) AS k FROM sizes GROUP BY d)
SELECT totals.d AS received_day, rows, complete_rows, k FROM totals LEFT JOIN k ON k.d = totals.d"""

# Entropy-based measures (floating point: compare within a relative 1e-9).
_MEASURES = _NODE_CLASS + """, ent AS (
  SELECT attribute, node, CAST(sum(n) AS BIGINT) AS n, -sum((n / tot) * log2(n / tot)) + 0.0 AS entropy
  FROM (SELECT attribute, node, n, sum(n) OVER (PARTITION BY attribute, node) AS tot FROM nc WHERE n > 0)
  GROUP BY attribute, node
), interior AS (
  SELECT t.attribute, t.node, ns.n FROM tree t JOIN ns ON ns.attribute = t.attribute AND ns.node = t.node
  WHERE t.n_children > 0 AND ns.n > 0
), split AS (
  SELECT i.attribute, i.node, coalesce(sum(e.n / i.n * e.entropy), 0.0) + 0.0 AS split_entropy
  FROM interior i JOIN tree c ON c.attribute = i.attribute AND c.parent = i.node
  LEFT JOIN ent e ON e.attribute = c.attribute AND e.node = c.node
  GROUP BY i.attribute, i.node
), gain AS (
  SELECT s.attribute, s.node,
         CASE WHEN abs(e.entropy - s.split_entropy) < 1e-12 THEN 0.0 ELSE e.entropy - s.split_entropy END AS gain
  FROM split s JOIN ent e ON e.attribute = s.attribute AND e.node = s.node
), loss AS (
  SELECT i.attribute, i.node, i.n, CAST(i.n - coalesce(min(ns.n) FILTER (WHERE ns.n > 0), 0) AS BIGINT) AS loss
  FROM interior i JOIN tree c ON c.attribute = i.attribute AND c.parent = i.node
  JOIN ns ON ns.attribute = c.attribute AND ns.node = c.node
  GROUP BY i.attribute, i.node, i.n
)"""

NODE_ENTROPY = _MEASURES + "\nSELECT attribute, node, n, entropy FROM ent"
SPLIT_ENTROPY = _MEASURES + "\nSELECT attribute, node, split_entropy FROM split"
INFORMATION_GAIN = _MEASURES + "\nSELECT attribute, node, gain FROM gain"
ANONYMITY_LOSS = _MEASURES + "\nSELECT attribute, node, n, loss FROM loss"
SPECIALIZATION_SCORE = _MEASURES + """
SELECT g.attribute, g.node, g.gain, l.loss, CASE WHEN l.loss = 0 THEN g.gain ELSE g.gain / l.loss END AS score
FROM gain g JOIN loss l ON l.attribute = g.attribute AND l.node = g.node"""

# Statements whose results hold floating-point measures.
APPROXIMATE_QUERIES: dict[str, str] = {
    "node_entropy": NODE_ENTROPY,
    "split_entropy": SPLIT_ENTROPY,
    "information_gain": INFORMATION_GAIN,
    "anonymity_loss": ANONYMITY_LOSS,
    "specialization_score": SPECIALIZATION_SCORE,
}

QUERIES: dict[str, str] = {
    "taxonomy_from_json": TAXONOMY_EDGES,
    "taxonomy_nodes": TAXONOMY_NODES,
    "taxonomy_paths": TAXONOMY_PATHS,
    "ancestor_at_level": LEVEL_ONE_ANCESTORS,
    "generalize_to_level": GENERALIZED_TO_LEVEL_ONE,
    "drop_incomplete_rows": COMPLETE_LEVEL_ONE_ROWS,
    "project_qids": QUASI_IDENTIFIER_PROJECTION,
    "compress_tuples": RAW_TUPLE_COUNTS,
    "node_support": NODE_SUPPORT,
    "node_class_counts": NODE_CLASS_COUNTS,
    "child_support": CHILD_SUPPORT,
    "child_class_counts": CHILD_CLASS_COUNTS,
    "feasibility_check": FEASIBILITY,
    "district_paths": DISTRICT_PATHS,
}
