"""Generic DataFrame operators: lookups, deduplication, merges, checks, reshapes."""

from farebox.operators.dedupe import (
    count_kept_by_maxima,
    deduplicate,
    deduplicate_scalable,
    group_maxima,
    keep_group_maxima,
)
from farebox.operators.lookups import (
    anti_join,
    lookup,
    lookup_default,
    lookup_roles,
)
from farebox.operators.merge import (
    MergeRefused,
    after_high_water,
    append_new_columns,
    high_water,
    merge_insert,
    merge_upsert,
    read_target,
)
from farebox.operators.quality import (
    Check,
    ContractViolation,
    accepted_values,
    blocking_failures,
    contract_diff,
    enforce_contract,
    expect,
    freshness,
    not_null,
    null_counts,
    relationships,
    run_checks,
    schema_rows,
    unique,
    unique_combination,
)

__all__ = [
    "count_kept_by_maxima", "deduplicate", "deduplicate_scalable", "group_maxima",
    "keep_group_maxima", "anti_join", "lookup", "lookup_default",
    "lookup_roles", "MergeRefused", "after_high_water", "append_new_columns", "high_water",
    "merge_insert", "merge_upsert", "read_target", "Check", "ContractViolation",
    "accepted_values", "blocking_failures", "contract_diff", "enforce_contract", "expect",
    "freshness", "not_null", "null_counts", "relationships", "run_checks", "schema_rows",
    "unique", "unique_combination",
]
