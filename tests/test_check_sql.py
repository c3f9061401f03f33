"""Every report with a check SQL statement returns what DuckDB returns
for that statement, on the regular test tables and on the odd ones (NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from propsales.plans import addresses, analytics, changes, comparables, feedchecks, quality, reports, resales
from tests.compare import as_bag, duck, normalise, sql_rows

# (report job, check SQL, whether row order is part of the result)
CASES = {
    "monthly_sales_by_prefix": (reports.monthly_sales_by_prefix_job, reports.MONTHLY_SALES_BY_PREFIX_SQL, True),
    "monthly_sales_by_city": (reports.monthly_sales_by_city_job, reports.MONTHLY_SALES_BY_CITY_SQL, True),
    "nearby_postcode_patterns": (reports.nearby_postcode_patterns_job, reports.NEARBY_POSTCODE_PATTERNS_SQL, False),
    "monthly_sales_near_point": (reports.monthly_sales_near_point_job, reports.MONTHLY_SALES_NEAR_POINT_SQL, True),
    "yearly_price_summary": (reports.yearly_price_summary_job, reports.YEARLY_PRICE_SUMMARY_SQL, False),
    "parse_feed_lines": (feedchecks.parse_feed_lines_job, feedchecks.PARSE_FEED_LINES_SQL, False),
    "snapshot_health": (feedchecks.snapshot_health_job, feedchecks.SNAPSHOT_HEALTH_SQL, False),
    "feed_added_rows": (changes.feed_added_rows_job, changes.FEED_ADDED_ROWS_SQL, False),
    "feed_removed_rows": (changes.feed_removed_rows_job, changes.FEED_REMOVED_ROWS_SQL, False),
    "distinct_stored_payloads": (changes.distinct_stored_payloads_job, changes.DISTINCT_STORED_PAYLOADS_SQL, False),
    "delete_sales_by_ids": (changes.delete_sales_by_ids_job, changes.DELETE_SALES_BY_IDS_SQL, False),
    "append_loaded_rows": (changes.append_loaded_rows_job, changes.APPEND_LOADED_ROWS_SQL, False),
    "sync_snapshot": (changes.sync_snapshot_job, changes.SYNC_SNAPSHOT_SQL, False),
    "change_counts": (changes.change_counts_job, changes.CHANGE_COUNTS_SQL, False),
    "change_counts_by_month": (changes.change_counts_by_month_job, changes.CHANGE_COUNTS_BY_MONTH_SQL, False),
    "snapshot_changes": (changes.snapshot_changes_job, changes.SNAPSHOT_CHANGES_SQL, False),
    "snapshot_change_summary": (changes.snapshot_change_summary_job, changes.SNAPSHOT_CHANGE_SUMMARY_SQL, False),
    "new_build_premium_by_city_year": (analytics.new_build_premium_by_city_year_job,
                                       analytics.NEW_BUILD_PREMIUM_BY_CITY_YEAR_SQL, False),
    "monthly_price_stats_by_outcode": (analytics.monthly_price_stats_by_outcode_job,
                                       analytics.MONTHLY_PRICE_STATS_BY_OUTCODE_SQL, False),
    "yearly_stats_by_city": (analytics.yearly_stats_by_city_job, analytics.YEARLY_STATS_BY_CITY_SQL, False),
    "price_band_counts": (analytics.price_band_counts_job, analytics.PRICE_BAND_COUNTS_SQL, False),
    "property_mix_by_year": (analytics.property_mix_by_year_job, analytics.PROPERTY_MIX_BY_YEAR_SQL, False),
    "median_price_by_city_year": (analytics.median_price_by_city_year_job,
                                  analytics.MEDIAN_PRICE_BY_CITY_YEAR_SQL, False),
    "monthly_median_price_by_county": (analytics.monthly_median_price_by_county_job,
                                       analytics.MONTHLY_MEDIAN_PRICE_BY_COUNTY_SQL, False),
    "top_outcodes_by_year": (analytics.top_outcodes_by_year_job, analytics.TOP_OUTCODES_BY_YEAR_SQL, False),
    "sales_within_km_of_point": (analytics.sales_within_km_of_point_job,
                                 analytics.SALES_WITHIN_KM_OF_POINT_SQL, False),
    "rolling_12m_price_by_city": (analytics.rolling_12m_price_by_city_job,
                                  analytics.ROLLING_12M_PRICE_BY_CITY_SQL, False),
    "year_over_year_change_by_city": (analytics.year_over_year_change_by_city_job,
                                      analytics.YEAR_OVER_YEAR_CHANGE_BY_CITY_SQL, False),
    "price_summary_rollup": (analytics.price_summary_rollup_job, analytics.PRICE_SUMMARY_ROLLUP_SQL, False),
    "registration_lag_by_month": (analytics.registration_lag_by_month_job,
                                  analytics.REGISTRATION_LAG_BY_MONTH_SQL, False),
    "sales_count_by_outcode": (analytics.sales_count_by_outcode_job, analytics.SALES_COUNT_BY_OUTCODE_SQL, False),
    "neighbourhood_sales_counts": (analytics.neighbourhood_sales_counts_job,
                                   analytics.NEIGHBOURHOOD_SALES_COUNTS_SQL, False),
    "duplicate_payloads_report": (quality.duplicate_payloads_report_job,
                                  quality.DUPLICATE_PAYLOADS_REPORT_SQL, False),
    "shared_id_report": (quality.shared_id_report_job, quality.SHARED_ID_REPORT_SQL, False),
    "sales_without_lookup_area": (quality.sales_without_lookup_area_job,
                                  quality.SALES_WITHOUT_LOOKUP_AREA_SQL, False),
    "lookup_code_conflicts": (quality.lookup_code_conflicts_job, quality.LOOKUP_CODE_CONFLICTS_SQL, False),
    "postcode_format_report": (quality.postcode_format_report_job, quality.POSTCODE_FORMAT_REPORT_SQL, False),
    "city_spelling_variants": (quality.city_spelling_variants_job, quality.CITY_SPELLING_VARIANTS_SQL, False),
    "column_null_profile": (quality.column_null_profile_job, quality.COLUMN_NULL_PROFILE_SQL, False),
    "price_outliers_by_outcode": (quality.price_outliers_by_outcode_job,
                                  quality.PRICE_OUTLIERS_BY_OUTCODE_SQL, False),
    "comparable_sales": (comparables.comparable_sales_job, comparables.COMPARABLE_SALES_SQL, False),
    "revalue_homes": (comparables.revalue_homes_job, comparables.REVALUE_HOMES_SQL, False),
    "check_keyed_sales": (addresses.check_keyed_sales_job, addresses.CHECK_KEYED_SALES_SQL, False),
    "complete_recent_counts": (analytics.complete_recent_counts_job, analytics.COMPLETE_RECENT_COUNTS_SQL, False),
    "standardise_addresses": (addresses.standardise_addresses_job, addresses.STANDARDISE_ADDRESSES_SQL, False),
    "address_variants_by_street": (addresses.address_variants_by_street_job,
                                   addresses.ADDRESS_VARIANTS_BY_STREET_SQL, False),
    "property_register": (addresses.property_register_job, addresses.PROPERTY_REGISTER_SQL, False),
    "repeat_sales_pairs": (resales.repeat_sales_pairs_job, resales.REPEAT_SALES_PAIRS_SQL, False),
}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql, ordered = CASES[name]
    got = job(spark, folder).collect()
    want = sql_rows(duck(folder), sql)
    if ordered:
        assert normalise(got) == normalise(want)
    else:
        assert as_bag(got) == as_bag(want)


def test_feed_line_errors_match_check_sql(spark, tables_dir):
    got = feedchecks.feed_line_errors_job(spark, tables_dir).select("snapshot", "line_no", "line").collect()
    want = sql_rows(duck(tables_dir), feedchecks.FEED_LINE_ERRORS_SQL)
    assert as_bag(got) == as_bag(want)


def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, tables_dir):
    names = ["sync_snapshot", "append_loaded_rows", "parse_feed_lines", "registration_lag_by_month",
             "monthly_sales_by_city"]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for name in names:
            job, sql, _ = CASES[name]
            assert as_bag(job(spark, tables_dir).collect()) == as_bag(sql_rows(duck(tables_dir), sql))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
