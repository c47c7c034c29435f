"""Text normalisation used before every hierarchy lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code 0 to 32 (controls and space).
# Spark's own trim() removes spaces only, so a tab would survive it.
_CONTROLS = "".join(map(chr, range(33)))


def trim_controls(col: Column | str) -> Column:
    """Strip leading and trailing characters of code 0 to 32 from a string column."""
    return F.btrim(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"), F.lit(_CONTROLS))
