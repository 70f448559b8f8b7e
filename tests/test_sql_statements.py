"""Each query compared with its standard-SQL statement of the same result, run by DuckDB
over the same Parquet tables, at the 0.01 scale and on the small table set with odd rows."""

import os

import pytest

from compare import assert_same
from dimhistory.plans import changes, checks, coverage, history_views, landing, loads, receipts, replay, star_schema
from dimhistory.streaming import jobs

CASES = [
    (checks.null_key_check, checks.NULL_KEY_CHECK_SQL),
    (checks.backdated_run_check, checks.BACKDATED_RUN_CHECK_SQL),
    (checks.load_preflight, checks.LOAD_PREFLIGHT_SQL),
    (checks.staging_quarantine, checks.STAGING_QUARANTINE_SQL),
    (checks.check_run_date, checks.CHECK_RUN_DATE_SQL),
    (checks.check_open_end, checks.CHECK_OPEN_END_SQL),
    (checks.duplicate_source_keys, checks.DUPLICATE_SOURCE_KEYS_SQL),
    (checks.duplicate_current_keys, checks.DUPLICATE_CURRENT_KEYS_SQL),
    (checks.staging_profile, checks.STAGING_PROFILE_SQL),
    (history_views.current_versions, history_views.CURRENT_VERSIONS_SQL),
    (history_views.row_fingerprint, history_views.ROW_FINGERPRINT_SQL),
    (history_views.history_as_of, history_views.HISTORY_AS_OF_SQL),
    (history_views.assortment_as_of, history_views.ASSORTMENT_AS_OF_SQL),
    (history_views.history_integrity_audit, history_views.HISTORY_INTEGRITY_AUDIT_SQL),
    (history_views.history_change_log, history_views.HISTORY_CHANGE_LOG_SQL),
    (history_views.compact_adjacent_versions, history_views.COMPACT_ADJACENT_VERSIONS_SQL),
    (history_views.version_duration_stats, history_views.VERSION_DURATION_STATS_SQL),
    (history_views.key_churn_top, history_views.KEY_CHURN_TOP_SQL),
    (history_views.location_moves, history_views.LOCATION_MOVES_SQL),
    (history_views.active_stores_per_day, history_views.ACTIVE_STORES_PER_DAY_SQL),
    (history_views.price_change_log, history_views.PRICE_CHANGE_LOG_SQL),
    (history_views.current_assortment_export, history_views.CURRENT_ASSORTMENT_EXPORT_SQL),
    (changes.new_keys, changes.NEW_KEYS_SQL),
    (changes.changed_rows, changes.CHANGED_ROWS_SQL),
    (changes.superseded_versions, changes.SUPERSEDED_VERSIONS_SQL),
    (changes.vanished_keys, changes.VANISHED_KEYS_SQL),
    (changes.returning_keys, changes.RETURNING_KEYS_SQL),
    (changes.changeset, loads.CHANGESET_SQL),
    (changes.change_preview, loads.CHANGE_PREVIEW_SQL),
    (changes.change_counts, changes.CHANGE_COUNTS_SQL),
    (loads.delta_load, loads.HISTORY_AFTER_FIRST_DELTA_SQL),
    (loads.history_diff_after_delta, loads.HISTORY_DIFF_AFTER_DELTA_SQL),
    (loads.full_load, loads.HISTORY_AFTER_FIRST_FULL_SQL),
    (loads.initial_load, loads.INITIAL_HISTORY_SQL),
    (loads.composite_key_load, loads.ASSORTMENT_AFTER_FIRST_DELTA_SQL),
    (replay.same_day_rerun, replay.SAME_DAY_RERUN_SQL),
    (replay.load_by_name, replay.LOAD_BY_NAME_SQL),
    (replay.history_from_snapshots, replay.HISTORY_FROM_SNAPSHOTS_SQL),
    (coverage.store_assortment_timeline, coverage.STORE_ASSORTMENT_TIMELINE_SQL),
    (coverage.placeholder_versions, coverage.PLACEHOLDER_VERSIONS_SQL),
    (star_schema.receipts_star_schema, star_schema.RECEIPTS_STAR_SCHEMA_SQL),
    (receipts.receipts_as_of_join, receipts.RECEIPTS_AS_OF_JOIN_SQL),
    (receipts.receipts_by_location_version, receipts.RECEIPTS_BY_LOCATION_VERSION_SQL),
    (receipts.orphan_receipts, receipts.ORPHAN_RECEIPTS_SQL),
    (receipts.daily_takings_per_version, receipts.DAILY_TAKINGS_PER_VERSION_SQL),
    (receipts.dedupe_receipts, receipts.DEDUPE_RECEIPTS_SQL),
    (receipts.late_receipts, receipts.LATE_RECEIPTS_SQL),
    (landing.csv_field_split, landing.CSV_FIELD_SPLIT_SQL),
    (landing.land_store_csv, landing.LAND_STORE_CSV_SQL),
    (landing.landing_file_inventory, landing.LANDING_FILE_INVENTORY_SQL),
    (landing.seed_history_append, landing.SEED_HISTORY_APPEND_SQL),
    (jobs.store_takings_stream, jobs.STORE_TAKINGS_SQL),
    (jobs.receipts_stream_enrich, receipts.RECEIPTS_AS_OF_JOIN_SQL),
    (jobs.stream_land_csv, landing.LAND_STORE_CSV_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, base), base, sql)


@pytest.mark.slow
def test_full_replay_matches_sql(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(replay.replay_store_runs(spark, base), base, replay.REPLAY_STORE_RUNS_SQL)
