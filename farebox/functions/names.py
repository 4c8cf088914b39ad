"""Code-to-name lookups that are too small to be tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor names by vendor code; any other code has no name (NULL).
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC.",
    2: "VeriFone Inc.",
    4: "Unknown",
}


def vendor_name(vendor_id: Column | str) -> Column:
    """Name of a vendor code, NULL for codes without one."""
    col = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when(col == code, name) if expr is None
                else expr.when(col == code, name))
    return expr
