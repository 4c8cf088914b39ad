"""Readers and writers: Parquet feeds and tables, CSV text, catalog and JDBC sinks."""

from farebox.sources.tables import (
    align_by_name,
    external_parquet,
    load_overwrite,
    read_seed_csv,
    read_table,
    scan_parquet,
    scan_csv_declared,
    scan_csv_inferred,
    scan_parquet_by_name,
    try_read_parquet,
    with_file_name,
)
from farebox.sources.writers import (
    create_schema,
    create_table_if_absent,
    materialize,
    replace_table,
    write_clustered,
    write_partitioned,
    write_relational,
    write_table,
)

__all__ = [
    "align_by_name", "external_parquet", "load_overwrite", "read_seed_csv",
    "scan_csv_declared", "scan_csv_inferred", "read_table", "scan_parquet",
    "scan_parquet_by_name", "try_read_parquet", "with_file_name", "create_schema",
    "create_table_if_absent", "materialize", "replace_table", "write_clustered",
    "write_partitioned", "write_relational", "write_table",
]
