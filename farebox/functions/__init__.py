"""Column expressions: keys and hashes, time arithmetic, casts and names.

Each function maps Columns to a Column and stays inside Spark's generated
code; none is a Python UDF.
"""

from farebox.functions.casts import cast_columns, to_bigint_lenient
from farebox.functions.keys import row_hash, surrogate_key
from farebox.functions.names import vendor_name, VENDOR_NAMES
from farebox.functions.time import (
    calendar_day,
    date_bound,
    duration_minutes,
    in_date_range,
    month_label,
    month_of_file,
    month_start,
    on_day,
    in_year,
)

__all__ = [
    "cast_columns", "to_bigint_lenient", "row_hash", "surrogate_key", "vendor_name",
    "VENDOR_NAMES", "calendar_day", "date_bound", "duration_minutes", "in_date_range",
    "month_label", "month_of_file", "month_start", "on_day", "in_year",
]
