"""Each query that has portable SQL beside it must equal that SQL run in DuckDB."""

import datetime
import os

import duckdb
import pytest

from listwise.plans import audits, files, items, progress, quality_reports, raw_reports, sheets
from listwise.streaming import feeds

CASES = [
    (raw_reports.latest_listings, raw_reports.LATEST_LISTINGS_SQL),
    (raw_reports.top_files_by_rows, raw_reports.TOP_FILES_BY_ROWS_SQL),
    (raw_reports.duplicate_groups_four_keys, raw_reports.DUPLICATE_GROUPS_FOUR_KEYS_SQL),
    (raw_reports.duplicate_rate_full_signature, raw_reports.DUPLICATE_RATE_FULL_SIGNATURE_SQL),
    (raw_reports.duplicate_rate_name_phone_city, raw_reports.DUPLICATE_RATE_NAME_PHONE_CITY_SQL),
    (raw_reports.duplicate_id_lists, raw_reports.DUPLICATE_ID_LISTS_SQL),
    (raw_reports.dedupe_raw_keep_lowest, raw_reports.DEDUPE_RAW_KEEP_LOWEST_SQL),
    (raw_reports.dedupe_raw_null_grouped, raw_reports.DEDUPE_RAW_NULL_GROUPED_SQL),
    (raw_reports.dedupe_raw_prefix_keys, raw_reports.DEDUPE_RAW_PREFIX_KEYS_SQL),
    (raw_reports.dedupe_named_state_keys, raw_reports.DEDUPE_NAMED_STATE_KEYS_SQL),
    (raw_reports.dedupe_within_file, raw_reports.DEDUPE_WITHIN_FILE_SQL),
    (raw_reports.dedupe_within_city, raw_reports.DEDUPE_RAW_KEEP_LOWEST_SQL),
    (raw_reports.state_value_fix, raw_reports.STATE_VALUE_FIX_SQL),
    (raw_reports.file_content_counts, raw_reports.FILE_CONTENT_COUNTS_SQL),
    (raw_reports.listing_overview_counts, raw_reports.LISTING_OVERVIEW_COUNTS_SQL),
    (files.registry_listing, files.REGISTRY_LISTING_SQL),
    (files.changed_files_since, files.CHANGED_FILES_SINCE_SQL),
    (files.new_csv_files, files.NEW_CSV_FILES_SQL),
    (files.file_dispatch_plan, files.FILE_DISPATCH_PLAN_SQL),
    (files.file_count_mismatch, files.FILE_COUNT_MISMATCH_SQL),
    (files.file_coverage, files.FILE_COVERAGE_SQL),
    (progress.load_progress_report, progress.LOAD_PROGRESS_REPORT_SQL),
    (items.item_completeness, items.ITEM_COMPLETENESS_SQL),
    (items.item_incomplete_export, items.ITEM_INCOMPLETE_EXPORT_SQL),
    (items.listing_search, items.LISTING_SEARCH_SQL),
    (items.typed_location_search, items.TYPED_LOCATION_SEARCH_SQL),
    (items.distinct_value_lists, items.DISTINCT_VALUE_LISTS_SQL),
    (items.item_duplicate_extras, items.ITEM_DUPLICATE_EXTRAS_SQL),
    (items.source_counts, items.SOURCE_COUNTS_SQL),
    (items.multi_source_businesses, items.MULTI_SOURCE_BUSINESSES_SQL),
    (items.source_kpis, items.SOURCE_KPIS_SQL),
    (items.category_source_breakdown, items.CATEGORY_SOURCE_BREAKDOWN_SQL),
    (items.category_counts_for_city, items.CATEGORY_COUNTS_FOR_CITY_SQL),
    (quality_reports.watermark_resume_point, quality_reports.WATERMARK_RESUME_POINT_SQL),
    (quality_reports.seven_day_trend, quality_reports.SEVEN_DAY_TREND_SQL),
    (quality_reports.today_counts, quality_reports.TODAY_COUNTS_SQL),
    (audits.duplicate_group_details, audits.DUPLICATE_GROUP_DETAILS_SQL),
    (sheets.listing_call_sheets, sheets.LISTING_CALL_SHEETS_SQL),
    (feeds.daily_load_trend, feeds.DAILY_LOAD_TREND_SQL),
]


def _canon(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{base}/{f}'")
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    got = _rows(tuple(r) for r in job(spark, base).collect())
    want = _rows(duck(base).execute(sql).fetchall())
    assert got == want
