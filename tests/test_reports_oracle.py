"""Each report against its plain-SQL statement run by DuckDB on the same tables."""

import pytest

from landwise.plans import (
    jobs, landing, landing_sql, names, names_sql, orders, orders_sql, requests, requests_sql,
)
from tests.compare import assert_same

CASES = [
    (landing.name_file_text_scan_report, landing_sql.NAME_FILE_TEXT_SCAN_SQL, None),
    (landing.order_text_scan_report, orders_sql.ORDER_TEXT_SCAN_SQL, None),
    (landing.accepted_name_rows_report, landing_sql.ACCEPTED_NAME_ROWS_SQL, None),
    (landing.rejected_name_rows_report, landing_sql.REJECTED_NAME_ROWS_KEYS_SQL, ["file_name", "line_no", "raw"]),
    (landing.landing_file_inventory_report, landing_sql.LANDING_FILE_INVENTORY_SQL, None),
    (landing.redelivered_files_report, landing_sql.REDELIVERED_FILES_SQL, None),
    (landing.order_field_count_profile_report, orders_sql.ORDER_FIELD_COUNT_PROFILE_SQL, None),
    (landing.file_birth_totals_by_year_report, landing_sql.FILE_BIRTH_TOTALS_BY_YEAR_SQL, None),
    (names.yearly_birth_totals_report, names_sql.YEARLY_BIRTH_TOTALS_SQL, None),
    (names.name_rank_by_year_report, names_sql.NAME_RANK_BY_YEAR_SQL, None),
    (names.top_names_per_year_report, names_sql.TOP_NAMES_PER_YEAR_SQL, None),
    (names.name_year_over_year_report, names_sql.NAME_YEAR_OVER_YEAR_SQL, None),
    (names.gender_neutral_names_report, names_sql.GENDER_NEUTRAL_NAMES_SQL, None),
    (names.name_lifespan_report, names_sql.NAME_LIFESPAN_SQL, None),
    (names.name_share_of_year_report, names_sql.NAME_SHARE_OF_YEAR_SQL, None),
    (names.cumulative_name_counts_report, names_sql.CUMULATIVE_NAME_COUNTS_SQL, None),
    (names.dedupe_name_counts_report, names_sql.DEDUPE_NAME_COUNTS_SQL, None),
    (names.name_spelling_variants_report, names_sql.NAME_SPELLING_VARIANTS_SQL, None),
    (names.birth_subtotals_report, names_sql.BIRTH_SUBTOTALS_SQL, None),
    (orders.clean_order_records_report, orders_sql.CLEAN_ORDER_RECORDS_SQL, None),
    (orders.delivered_orders_report, orders_sql.DELIVERED_ORDERS_SQL, None),
    (orders.other_orders_report, orders_sql.OTHER_ORDERS_SQL, None),
    (orders.order_status_counts_report, orders_sql.ORDER_STATUS_COUNTS_SQL, None),
    (orders.orders_by_restaurant_report, orders_sql.ORDERS_BY_RESTAURANT_SQL, None),
    (orders.orders_by_payment_mode_report, orders_sql.ORDERS_BY_PAYMENT_MODE_SQL, None),
    (orders.daily_order_counts_report, orders_sql.DAILY_ORDER_COUNTS_SQL, None),
    (orders.dedupe_orders_report, orders_sql.DEDUPE_ORDERS_SQL, None),
    (orders.customer_order_summary_report, orders_sql.CUSTOMER_ORDER_SUMMARY_SQL, None),
    (orders.top_restaurants_report, orders_sql.TOP_RESTAURANTS_SQL, None),
    (orders.hourly_order_profile_report, orders_sql.HOURLY_ORDER_PROFILE_SQL, None),
    (orders.item_frequency_report, orders_sql.ITEM_FREQUENCY_SQL, None),
    (orders.feedback_term_frequency_report, orders_sql.FEEDBACK_TERM_FREQUENCY_SQL, None),
    (orders.late_order_profile_report, orders_sql.LATE_ORDER_PROFILE_SQL, None),
    (orders.restaurant_daily_revenue_report, orders_sql.RESTAURANT_DAILY_REVENUE_SQL, None),
    (orders.customer_retention_report, orders_sql.CUSTOMER_RETENTION_SQL, None),
    (orders.dishes_ordered_together_report, orders_sql.DISHES_ORDERED_TOGETHER_SQL, None),
    (orders.route_orders_report, orders_sql.ROUTE_ORDERS_WITH_QUARANTINE_SQL, None),
    (requests.latest_request_state_report, requests_sql.CURRENT_REQUESTS_SQL, None),
    (requests.requests_by_complaint_report, requests_sql.REQUESTS_BY_COMPLAINT_SQL, None),
    (requests.monthly_request_volume_report, requests_sql.MONTHLY_REQUEST_VOLUME_SQL, None),
    (requests.time_to_close_stats_report, requests_sql.TIME_TO_CLOSE_STATS_SQL, None),
    (requests.open_backlog_by_district_report, requests_sql.OPEN_BACKLOG_BY_DISTRICT_SQL, None),
    (requests.request_grid_counts_report, requests_sql.REQUEST_GRID_COUNTS_SQL, None),
    (requests.top_zips_per_complaint_report, requests_sql.TOP_ZIPS_PER_COMPLAINT_SQL, None),
    (requests.request_status_transitions_report, requests_sql.REQUEST_STATUS_TRANSITIONS_SQL, None),
    (requests.requests_by_city_report, requests_sql.REQUESTS_BY_CITY_SQL, None),
    (requests.close_within_sla_report, requests_sql.CLOSE_WITHIN_SLA_SQL, None),
    (requests.daily_open_backlog_report, requests_sql.DAILY_OPEN_BACKLOG_SQL, None),
    (requests.requests_by_channel_report, requests_sql.REQUESTS_BY_CHANNEL_SQL, None),
    (jobs.request_status_history_run, requests_sql.REQUEST_STATUS_HISTORY_SQL, None),
    (jobs.changed_requests_since_run, requests_sql.CHANGED_REQUESTS_SQL, None),
    (jobs.load_request_files_run, requests_sql.LOAD_REQUEST_FILES_SQL, None),
    (landing.name_reject_reasons_report, landing_sql.NAME_REJECT_REASONS_SQL, None),
]


@pytest.mark.parametrize("report,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, duck, sf001, report, sql, columns):
    assert_same(report(spark, sf001), duck, sql, columns)
