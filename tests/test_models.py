"""Models, reports, checks and layouts agree with their expected-answer SQL.

Each job runs on the small tables and on the odd tables (nulls, repeated rows
and repeated keys); the expected-answer SQL runs in DuckDB over the same files.
"""

from __future__ import annotations

import pytest

from farebox.plans import (
    checks,
    corrections,
    fleet,
    incremental,
    loads,
    marts,
    reconciliation,
    reports,
    retrieval,
    sql,
    staging,
    trips,
    warehouse,
    zones,
)
from tests.compare import assert_same

CASES = [
    ("stage_green", staging.stage_green_job, sql.STAGE_GREEN_SQL),
    ("stage_yellow", staging.stage_yellow_job, sql.STAGE_YELLOW_SQL),
    ("stage_fhv", staging.stage_fhv_job, sql.STAGE_FHV_SQL),
    ("fhv_count", staging.fhv_count_job, sql.FHV_COUNT_SQL),
    ("staging_rejects", staging.staging_rejects_job, sql.STAGING_REJECTS_SQL),
    ("union_trips", trips.union_trips_job, sql.UNION_TRIPS_SQL),
    ("clean_trips", trips.clean_trips_job, sql.CLEAN_TRIPS_SQL),
    ("trip_key_audit", trips.trip_key_audit_job, sql.TRIP_KEY_AUDIT_SQL),
    ("deduplicate_trips_latest", trips.deduplicate_trips_latest_job,
     sql.DEDUPLICATE_TRIPS_LATEST_SQL),
    ("duplicate_trip_report", trips.duplicate_trip_report_job, sql.DUPLICATE_TRIP_REPORT_SQL),
    ("dim_zones", marts.dim_zones_job, sql.DIM_ZONES_SQL),
    ("fact_trips", marts.fact_trips_job, sql.FACT_TRIPS_SQL),
    ("dim_vendors", marts.dim_vendors_job, sql.DIM_VENDORS_SQL),
    ("monthly_zone_revenue", marts.monthly_zone_revenue_job, sql.MONTHLY_ZONE_REVENUE_SQL),
    ("rollup_row_count", reports.rollup_row_count_job, sql.ROLLUP_ROW_COUNT_SQL),
    ("yearly_zone_revenue", reports.yearly_zone_revenue_job, sql.YEARLY_ZONE_REVENUE_SQL),
    ("trips_in_month", reports.trips_in_month_job, sql.TRIPS_IN_MONTH_SQL),
    ("pivot_monthly_revenue", reports.pivot_monthly_revenue_job, sql.PIVOT_MONTHLY_REVENUE_SQL),
    ("short_trips_count", reports.short_trips_count_job, sql.SHORT_TRIPS_COUNT_SQL),
    ("daily_distance_rank", reports.daily_distance_rank_job, sql.DAILY_DISTANCE_RANK_SQL),
    ("zone_revenue_on_day", reports.zone_revenue_on_day_job, sql.ZONE_REVENUE_ON_DAY_SQL),
    ("top_tip_dropoff_zones", reports.top_tip_dropoff_zones_job, sql.TOP_TIP_DROPOFF_ZONES_SQL),
    ("zero_fare_count", reports.zero_fare_count_job, sql.ZERO_FARE_COUNT_SQL),
    ("vendors_between_dates", reports.vendors_between_dates_job, sql.VENDORS_BETWEEN_DATES_SQL),
    ("zone_pair_flows", reports.zone_pair_flows_job, sql.ZONE_PAIR_FLOWS_SQL),
    ("daily_feed_summary", reports.daily_feed_summary_job, sql.DAILY_FEED_SUMMARY_SQL),
    ("payment_mix_monthly", reports.payment_mix_monthly_job, sql.PAYMENT_MIX_MONTHLY_SQL),
    ("borough_monthly_revenue", reports.borough_monthly_revenue_job,
     sql.BOROUGH_MONTHLY_REVENUE_SQL),
    ("vendor_monthly_revenue", reports.vendor_monthly_revenue_job,
     sql.VENDOR_MONTHLY_REVENUE_SQL),
    ("nest_trips_by_zone_day", reports.nest_trips_by_zone_day_job,
     sql.NEST_TRIPS_BY_ZONE_DAY_SQL),
    ("custom_expectations", reports.custom_expectations_job, sql.CUSTOM_EXPECTATIONS_SQL),
    ("late_rows_by_file", reports.late_rows_by_file_job, sql.LATE_ROWS_BY_FILE_SQL),
    ("fhv_base_monthly", reports.fhv_base_monthly_job, sql.FHV_BASE_MONTHLY_SQL),
    ("source_freshness", reports.source_freshness_job, sql.SOURCE_FRESHNESS_SQL),
    ("check_not_null", checks.check_not_null_job, sql.CHECK_NOT_NULL_SQL),
    ("check_unique", checks.check_unique_job, sql.CHECK_UNIQUE_SQL),
    ("check_accepted_values", checks.check_accepted_values_job, sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", checks.check_relationships_job, sql.CHECK_RELATIONSHIPS_SQL),
    ("check_unique_combination", checks.check_unique_combination_job,
     sql.CHECK_UNIQUE_COMBINATION_SQL),
    ("enforce_fact_contract", checks.enforce_fact_contract_job, sql.ENFORCE_FACT_CONTRACT_SQL),
    ("refresh_fact_incremental", incremental.refresh_fact_incremental_job,
     sql.REFRESH_FACT_INCREMENTAL_SQL),
    ("high_water_dropped_rows", incremental.high_water_dropped_rows_job,
     sql.HIGH_WATER_DROPPED_ROWS_SQL),
    ("fact_add_new_columns", incremental.fact_add_new_columns_job,
     sql.FACT_ADD_NEW_COLUMNS_SQL),
    ("zone_history_snapshot", zones.zone_history_snapshot_job, sql.ZONE_HISTORY_SNAPSHOT_SQL),
    ("compare_zone_exports", zones.compare_zone_exports_job, sql.COMPARE_ZONE_EXPORTS_SQL),
    ("merge_upsert_zones", zones.merge_upsert_zones_job, sql.MERGE_UPSERT_ZONES_SQL),
    ("load_raw_tables", warehouse.load_raw_tables_job, sql.LOAD_RAW_TABLES_SQL),
    ("ingest_trips_to_sql", warehouse.ingest_trips_to_sql_job, sql.INGEST_TRIPS_TO_SQL_SQL),
    ("warehouse_load_partitioned", warehouse.warehouse_load_partitioned_job,
     sql.WAREHOUSE_LOAD_PARTITIONED_SQL),
    ("partitioned_copy_count", warehouse.partitioned_copy_count_job,
     sql.PARTITIONED_COPY_COUNT_SQL),
    ("write_month_partitioned", warehouse.write_month_partitioned_job,
     sql.WRITE_MONTH_PARTITIONED_SQL),
    ("recluster_partitions", warehouse.recluster_partitions_job, sql.RECLUSTER_PARTITIONS_SQL),
    ("audit_load", loads.audit_load_job, sql.AUDIT_LOAD_SQL),
    ("csv_schema_drift_report", loads.csv_schema_drift_report_job,
     sql.CSV_SCHEMA_DRIFT_REPORT_SQL),
    ("revenue_reconciliation", reconciliation.revenue_reconciliation_job,
     reconciliation.REVENUE_RECONCILIATION_SQL),
    ("trips_under_way", fleet.trips_under_way_job, fleet.TRIPS_UNDER_WAY_SQL),
    ("retrieve_context", retrieval.retrieve_context_job, retrieval.BEST_PASSAGES_SQL),
]

SLOW_CASES = [
    ("monthly_fact_refresh_sequence", incremental.monthly_fact_refresh_sequence_job,
     sql.MONTHLY_FACT_REFRESH_SEQUENCE_SQL),
    ("incremental_rollup_refresh", incremental.incremental_rollup_refresh_job,
     sql.INCREMENTAL_ROLLUP_REFRESH_SQL),
    ("refresh_fact_late_trips", corrections.refresh_fact_late_trips_job, sql.FACT_TRIPS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_answer_sql(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, query)


@pytest.mark.parametrize("name,job,query", SLOW_CASES, ids=[c[0] for c in SLOW_CASES])
def test_monthly_sequences_match_answer_sql(spark, sf001, name, job, query):
    assert_same(job(spark, sf001), sf001, query)
