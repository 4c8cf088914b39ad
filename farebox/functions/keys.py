"""Row hashes and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _as_text(column: Column | str, data_type: T.DataType | None = None) -> Column:
    """Text form of a key value; timestamps print as ``yyyy-MM-dd HH:mm:ss``."""
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    return col.cast("string")


def row_hash(columns: list[tuple[Column | str, T.DataType | None]],
             separator: str = "") -> Column:
    """16-byte MD5 of the columns as text, NULL as empty.

    With the default empty separator, (1, 23) and (12, 3) collide; that is the
    warehouse load's behaviour and is kept so reloads match earlier loads.
    """
    parts = [F.coalesce(_as_text(c, t), F.lit("")) for c, t in columns]
    return F.unhex(F.md5(F.concat_ws(separator, *parts)))


def surrogate_key(columns: list[tuple[Column | str, T.DataType | None]],
                  null_marker: str = "_null_") -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``.

    ``concat_ws`` skips NULLs, so each value is coalesced to a marker first;
    the trip models call this only on complete keys.
    """
    parts = [F.coalesce(_as_text(c, t), F.lit(null_marker)) for c, t in columns]
    return F.md5(F.concat_ws("-", *parts))
