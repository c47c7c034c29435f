"""kcloak: publish large tables under k-anonymity with Spark.

Given a table, its quasi-identifier columns and a value hierarchy for each,
kcloak starts from the most general labels and refines them where that keeps
the most information about a sensitive column, for as long as every row still
looks like at least k - 1 others (top-down specialization).  Every step is a
DataFrame operator that can be used on its own.

Subpackages:

* ``kcloak.sources``   - readers and writers: strict CSV, hierarchy JSON.
* ``kcloak.functions`` - column helpers: trimming, seeded draws, checked joins.
* ``kcloak.operators`` - hierarchy, recoding, measurement, scoring, search,
  synthesis, audits and estimates as DataFrame -> DataFrame functions.
* ``kcloak.plans``     - end-to-end jobs over the census tables.
* ``kcloak.streaming`` - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
