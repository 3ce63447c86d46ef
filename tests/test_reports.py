import pytest

from saleslake.plans import changes, lake, reports
from tests.oracle import assert_matches_sql

CASES = [
    (reports.sales_by_category_month, reports.SALES_BY_CATEGORY_MONTH_SQL),
    (reports.category_share_by_month, reports.CATEGORY_SHARE_BY_MONTH_SQL),
    (reports.monthly_rollup, reports.MONTHLY_ROLLUP_SQL),
    (reports.seller_totals, reports.SELLER_TOTALS_SQL),
    (reports.buyer_totals, reports.BUYER_TOTALS_SQL),
    (reports.event_sales_totals, reports.EVENT_SALES_TOTALS_SQL),
    (reports.seller_monthly_payouts, reports.SELLER_MONTHLY_PAYOUTS_SQL),
    (reports.top_events_by_month, reports.TOP_EVENTS_BY_MONTH_SQL),
    (reports.venue_fill_rate, reports.VENUE_FILL_RATE_SQL),
    (reports.listing_sell_through, reports.LISTING_SELL_THROUGH_SQL),
    (reports.days_to_sale, reports.DAYS_TO_SALE_SQL),
    (reports.weekday_sales, reports.WEEKDAY_SALES_SQL),
    (reports.state_flows, reports.STATE_FLOWS_SQL),
    (reports.commission_rate_outliers, reports.COMMISSION_RATE_OUTLIERS_SQL),
    (reports.buyer_cohort_retention, reports.BUYER_COHORT_RETENTION_SQL),
    (reports.scalper_detection, reports.SCALPER_DETECTION_SQL),
    (reports.late_change_report, reports.LATE_CHANGE_REPORT_SQL),
    (reports.silver_sales_dedup, reports.SILVER_SALES_DEDUP_SQL),
    (reports.seller_commission_reconciliation, reports.SELLER_COMMISSION_RECONCILIATION_SQL),
    (reports.price_realization_by_category_month, reports.PRICE_REALIZATION_BY_CATEGORY_MONTH_SQL),
    (reports.buyer_rfm_scores, reports.BUYER_RFM_SCORES_SQL),
    (changes.sales_history, changes.SALES_HISTORY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_running_totals_in_month_order(spark, sf0001):
    assert_matches_sql(reports.running_monthly_totals(spark, sf0001), sf0001, reports.RUNNING_MONTHLY_TOTALS_SQL, ordered=False)


@pytest.mark.parametrize("job, sql", [
    (reports.days_to_sale, reports.DAYS_TO_SALE_SQL),
    (reports.late_change_report, reports.LATE_CHANGE_REPORT_SQL),
], ids=["days_to_sale", "late_change_report"])
def test_durations_do_not_depend_on_session_time_zone(spark, odd, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(job(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
