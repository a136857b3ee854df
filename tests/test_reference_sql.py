"""Every library job against its reference SQL, run by DuckDB over the same tables.

The comparison ignores row order.  Tables come from the small scale and from the
folder of odd rows (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same, duck

JOBS = [
    ("clickflow.plans.clickstream", "run_hot_categories", "HOT_CATEGORIES_SQL"),
    ("clickflow.plans.clickstream", "run_hot_categories_independent", "HOT_CATEGORIES_INDEPENDENT_SQL"),
    ("clickflow.plans.clickstream", "run_top_sessions_per_category", "TOP_SESSIONS_PER_CATEGORY_SQL"),
    ("clickflow.plans.clickstream", "run_page_conversion", "PAGE_CONVERSION_SQL"),
    ("clickflow.plans.clickstream", "run_category_conversion_funnel", "CATEGORY_CONVERSION_FUNNEL_SQL"),
    ("clickflow.plans.clickstream", "run_session_page_lists", "SESSION_PAGE_LISTS_SQL"),
    ("clickflow.plans.clickstream", "run_session_summary", "SESSION_SUMMARY_SQL"),
    ("clickflow.plans.clickstream", "run_reduce_kinds_by_page", "REDUCE_KINDS_BY_PAGE_SQL"),
    ("clickflow.plans.clickstream", "run_count_actions", "COUNT_ACTIONS_SQL"),
    ("clickflow.plans.clickstream", "run_count_by_session", "COUNT_BY_SESSION_SQL"),
    ("clickflow.plans.clickstream", "run_distinct_actions", "DISTINCT_ACTIONS_SQL"),
    ("clickflow.plans.clickstream", "run_top_k_users", "TOP_K_USERS_SQL"),
    ("clickflow.plans.clickstream", "run_keyword_count_map", "KEYWORD_COUNT_MAP_SQL"),
    ("clickflow.plans.clickstream", "run_user_activity_profile", "USER_ACTIVITY_PROFILE_SQL"),
    ("clickflow.plans.clickstream", "run_flatten_order_products", "FLATTEN_ORDER_PRODUCTS_SQL"),
    ("clickflow.plans.clickstream", "run_flatten_mixed_ids", "FLATTEN_MIXED_IDS_SQL"),
    ("clickflow.plans.clickstream", "run_actions_left_city", "ACTIONS_LEFT_CITY_SQL"),
    ("clickflow.plans.clickstream", "run_city_lookup_default", "CITY_LOOKUP_DEFAULT_SQL"),
    ("clickflow.plans.clickstream", "run_actions_with_profiles", "ACTIONS_WITH_PROFILES_SQL"),
    ("clickflow.plans.clickstream", "run_hourly_activity", "HOURLY_ACTIVITY_SQL"),
    ("clickflow.plans.products", "run_area_top_products", "AREA_TOP_PRODUCTS_SQL"),
    ("clickflow.plans.products", "run_area_top_products_remark", "AREA_TOP_PRODUCTS_REMARK_SQL"),
    ("clickflow.plans.products", "run_group_products_by_initial", "GROUP_PRODUCTS_BY_INITIAL_SQL"),
    ("clickflow.plans.products", "run_products_right_clicks", "PRODUCTS_RIGHT_CLICKS_SQL"),
    ("clickflow.plans.products", "run_zip_cities_products", "ZIP_CITIES_PRODUCTS_SQL"),
    ("clickflow.plans.ads", "run_dedupe_ad_messages", "DEDUPE_AD_MESSAGES_SQL"),
    ("clickflow.plans.ads", "run_take_first_messages", "TAKE_FIRST_MESSAGES_SQL"),
    ("clickflow.plans.ads", "run_top_ads_per_province", "TOP_ADS_PER_PROVINCE_SQL"),
    ("clickflow.plans.ads", "run_ad_geo_daily_counts_table", "AD_GEO_DAILY_COUNTS_SQL"),
    ("clickflow.plans.ads", "run_ad_click_trend", "AD_CLICK_TREND_SQL"),
    ("clickflow.plans.ads", "run_ad_trend_json", "AD_TREND_JSON_SQL"),
    ("clickflow.plans.ads", "run_stream_tumbling_ad_counts", "STREAM_TUMBLING_AD_COUNTS_SQL"),
    ("clickflow.plans.ads", "run_stream_sliding_ad_counts", "STREAM_SLIDING_AD_COUNTS_SQL"),
    ("clickflow.plans.ads", "run_stream_join_ads_actions", "STREAM_JOIN_ADS_ACTIONS_SQL"),
    ("clickflow.plans.ads", "run_banned_user_clicks_report", "BANNED_USER_CLICKS_REPORT_SQL"),
    ("clickflow.plans.ads", "run_ad_user_daily_counts", "AD_USER_DAILY_COUNTS_SQL"),
    ("clickflow.plans.ads", "run_late_ad_daily_totals_watermark", "LATE_AD_DAILY_TOTALS_WATERMARK_SQL"),
    ("clickflow.plans.ads", "run_union_click_events", "UNION_CLICK_EVENTS_SQL"),
    ("clickflow.plans.ads", "run_intersect_users", "INTERSECT_USERS_SQL"),
    ("clickflow.plans.ads", "run_ad_daily_reach", "AD_DAILY_REACH_SQL"),
    ("clickflow.plans.ads", "run_ad_click_through", "AD_CLICK_THROUGH_SQL"),
    ("clickflow.plans.weblog", "run_access_urls", "ACCESS_URLS_SQL"),
    ("clickflow.plans.weblog", "run_access_hourly", "ACCESS_HOURLY_SQL"),
    ("clickflow.plans.weblog", "run_access_on_day", "ACCESS_ON_DAY_SQL"),
    ("clickflow.plans.weblog", "run_count_by_value_lines", "COUNT_BY_VALUE_LINES_SQL"),
    ("clickflow.plans.weblog", "run_sort_product_ids_numeric", "SORT_PRODUCT_IDS_NUMERIC_SQL"),
    ("clickflow.plans.weblog", "run_parse_access_batches", "PARSE_ACCESS_BATCHES_SQL"),
    ("clickflow.plans.text", "run_word_count", "WORD_COUNT_SQL"),
    ("clickflow.plans.text", "run_keyword_search", "KEYWORD_SEARCH_SQL"),
    ("clickflow.plans.profiles", "run_integer_mean_by_key", "INTEGER_MEAN_BY_KEY_SQL"),
    ("clickflow.plans.profiles", "run_average_age_sql", "AVERAGE_AGE_SQL_SQL"),
    ("clickflow.plans.profiles", "run_average_salary_typed", "AVERAGE_SALARY_TYPED_SQL"),
    ("clickflow.plans.profiles", "run_average_age_integer", "AVERAGE_AGE_INTEGER_SQL"),
    ("clickflow.plans.profiles", "run_take_ordered_profiles", "TAKE_ORDERED_PROFILES_SQL"),
    ("clickflow.plans.profiles", "run_subtract_banned_profiles", "SUBTRACT_BANNED_PROFILES_SQL"),
    ("clickflow.plans.profiles", "run_profile_ban_cogroup", "PROFILE_BAN_COGROUP_SQL"),
    ("clickflow.plans.layout", "run_slice_tag_rows", "SLICE_TAG_ROWS_SQL"),
    ("clickflow.plans.layout", "run_slice_select_rows", "SLICE_SELECT_ROWS_SQL"),
    ("clickflow.plans.layout", "run_slice_collect_rows", "SLICE_COLLECT_ROWS_SQL"),
    ("clickflow.plans.layout", "run_slice_max_salary", "SLICE_MAX_SALARY_SQL"),
    ("clickflow.plans.layout", "run_aggregate_by_key_slices", "AGGREGATE_BY_KEY_SLICES_SQL"),
    ("clickflow.plans.layout", "run_fold_by_key_slices", "FOLD_BY_KEY_SLICES_SQL"),
    ("clickflow.plans.layout", "run_fold_all_slices", "FOLD_ALL_SLICES_SQL"),
    ("clickflow.plans.layout", "run_compact_action_files", "COMPACT_ACTION_FILES_SQL"),
    ("clickflow.plans.layout", "run_route_actions_by_rule", "ROUTE_ACTIONS_BY_RULE_SQL"),
    ("clickflow.plans.layout", "run_partition_actions_by_user", "PARTITION_ACTIONS_BY_USER_SQL"),
    ("clickflow.plans.storage", "run_write_action_text", "WRITE_ACTION_TEXT_SQL"),
    ("clickflow.plans.storage", "run_action_parquet_round_trip", "ACTION_PARQUET_ROUND_TRIP_SQL"),
    ("clickflow.plans.storage", "run_ad_counts_key_value_file", "AD_COUNTS_KEY_VALUE_FILE_SQL"),
    ("clickflow.plans.storage", "run_sql_on_parquet_path", "SQL_ON_PARQUET_PATH_SQL"),
    ("clickflow.plans.storage", "run_catalog_listing", "CATALOG_LISTING_SQL"),
    ("clickflow.plans.storage", "run_observed_action_totals", "OBSERVED_ACTION_TOTALS_SQL"),
    ("clickflow.plans.shop", "run_daily_report", "DAILY_REPORT_SQL"),
    ("clickflow.plans.shop", "run_search_outcomes", "SEARCH_OUTCOMES_SQL"),
    ("clickflow.plans.shop", "run_also_ordered", "ALSO_ORDERED_SQL"),
    ("clickflow.plans.shop", "run_unpaid_orders", "UNPAID_ORDERS_SQL"),
    ("clickflow.plans.shop", "run_weekly_retention", "WEEKLY_RETENTION_SQL"),
    ("clickflow.plans.shop", "run_audit_tables", "AUDIT_TABLES_SQL"),
    ("clickflow.plans.weblog", "run_web_visits", "WEB_VISITS_SQL"),
    ("clickflow.plans.weblog", "run_url_health", "URL_HEALTH_SQL"),
    ("clickflow.plans.ads", "run_delivery_audit", "DELIVERY_AUDIT_SQL"),
    ("clickflow.plans.weblog", "run_traffic_alerts", "TRAFFIC_ALERTS_SQL"),
    ("clickflow.plans.text", "run_file_keywords", "FILE_KEYWORDS_SQL"),
    ("clickflow.plans.shop", "run_search_completions", "SEARCH_COMPLETIONS_SQL"),
    ("clickflow.plans.privacy", "run_forget_banned_users", "FORGET_BANNED_USERS_SQL"),
    ("clickflow.plans.ads", "run_add_banned_users", "ADD_BANNED_USERS_SQL"),
    ("clickflow.plans.ads", "run_add_geo_counts", "AD_GEO_DAILY_COUNTS_SQL"),
    ("clickflow.plans.storage", "run_load_tables", "LOAD_TABLES_SQL"),
    ("clickflow.plans.storage", "run_profiles_json_to_parquet", "PROFILES_JSON_TO_PARQUET_SQL"),
    ("clickflow.plans.billing", "run_billable_clicks", "BILLABLE_CLICKS_SQL"),
    ("clickflow.plans.paths", "run_frequent_paths", "FREQUENT_PATHS_SQL"),
    ("clickflow.plans.ingest", "run_ingest_action_lines", "INGEST_ACTION_LINES_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,runner,sql", JOBS, ids=[j[1][4:] for j in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, module, runner, sql):
    data_dir = os.path.join(data_root, folder)
    m = importlib.import_module(module)
    df = getattr(m, runner)(spark, data_dir)
    assert_same(df, duck(data_dir), getattr(m, sql))
