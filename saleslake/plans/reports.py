"""Report jobs over the source tables of a folder.

Each ``(spark, source_dir)`` function returns a lazy DataFrame; the SQL
constants below state the same results in DuckDB's dialect over the source
tables and serve as expected answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import enrich, reports, sales
from saleslake.plans.lake import MONTHLY_SALES_SQL, enrich_sources, write_gold_by_category
from saleslake.sources.lake import REFINED_LAYOUT, SILVER, new_lake
from saleslake.sources.tables import SourceTables


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def event_category_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return enrich.event_category_lookup(s.events, s.category)


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category_month(enrich_sources(_src(spark, source_dir)))


def category_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_by_month(enrich_sources(_src(spark, source_dir)))


def running_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running totals over the monthly report read from a stored category gold table."""
    lake = new_lake(spark)
    gold = write_gold_by_category(lake, enrich_sources(_src(spark, source_dir)))
    return reports.running_monthly_totals(reports.monthly_report(gold))


def monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_rollup(enrich_sources(_src(spark, source_dir)))


def seller_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.seller_totals(_src(spark, source_dir).sales)


def buyer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.buyer_totals(_src(spark, source_dir).sales)


def event_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.event_sales_totals(_src(spark, source_dir).sales)


def seller_monthly_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.seller_monthly_payouts(_src(spark, source_dir).sales)


def top_events_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_events_by_month(_src(spark, source_dir).sales)


def venue_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.venue_fill_rate(s.sales, s.events, s.venue)


def listing_sell_through(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.listing_sell_through(s.listing, s.sales)


def days_to_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.days_to_sale(s.sales, s.listing)


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.weekday_sales(s.sales, s.calendar)


def state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.state_flows(s.sales, s.users)


def commission_rate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.commission_rate_outliers(_src(spark, source_dir).sales)


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.buyer_cohort_retention(_src(spark, source_dir).sales)


def scalper_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales.scalper_detection(s.sales, s.listing)


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.late_changes(_src(spark, source_dir).sales_changes)


def seller_commission_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission charged per seller and month against the standard 15% fee."""
    return sales.seller_commission_reconciliation(_src(spark, source_dir).sales)


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers scored 1 to 5 on how recently, how often and for how much they bought."""
    return sales.buyer_rfm_scores(_src(spark, source_dir).sales)


def price_realization_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """What buyers paid against the listed ticket price, per category group and month."""
    s = _src(spark, source_dir)
    return sales.price_realization(s.sales, s.listing, s.events, s.category)


def silver_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse repeated sales rows to one per salesid and store them as refined sales."""
    lake = new_lake(spark)
    rows = sales.one_per_key(_src(spark, source_dir).sales, "salesid")
    return lake.write(rows, "refined_sales", lake.location(SILVER, "sales"), REFINED_LAYOUT)


# -- the same results stated in DuckDB SQL ------------------------------------

_SALES_ONCE = "(SELECT DISTINCT * FROM ticket_sales)"

SALES_BY_CATEGORY_MONTH_SQL = f"""
SELECT catgroup, catname, CAST(year(caldate) AS INTEGER) AS sales_year, CAST(month(caldate) AS INTEGER) AS sales_month,
       CAST(sum(sale_amount) AS DECIMAL(28,2)) AS sum_sales, CAST(sum(commission) AS DECIMAL(18,2)) AS sum_commission,
       count(*) AS order_volume
FROM enriched_sales
GROUP BY 1, 2, 3, 4
"""

CATEGORY_SHARE_BY_MONTH_SQL = f"""
WITH g AS (
    SELECT CAST(year(caldate) AS INTEGER) AS sales_year, CAST(month(caldate) AS INTEGER) AS sales_month, catgroup,
           CAST(sum(sale_amount) AS DECIMAL(28,2)) AS sum_sales
    FROM enriched_sales GROUP BY 1, 2, 3
)
SELECT sales_year, sales_month, catgroup, sum_sales,
       CASE WHEN sum(sum_sales) OVER w <> 0 THEN CAST(sum_sales AS DOUBLE) / CAST(sum(sum_sales) OVER w AS DOUBLE) END AS share
FROM g WINDOW w AS (PARTITION BY sales_year, sales_month)
"""

RUNNING_MONTHLY_TOTALS_SQL = f"""
SELECT sales_year, sales_month, sum_sales,
       CAST(sum(sum_sales) OVER (ORDER BY sales_year, sales_month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_sales
FROM ({MONTHLY_SALES_SQL}) AS m
WHERE sales_year IS NOT NULL AND sales_month IS NOT NULL
"""

MONTHLY_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(catgroup, sales_year, sales_month) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER)
           AS grouping_level,
       catgroup, sales_year, sales_month,
       CAST(sum(sale_amount) AS DECIMAL(28,2)) AS sum_sales, count(*) AS order_volume
FROM (SELECT catgroup, CAST(year(caldate) AS INTEGER) AS sales_year, CAST(month(caldate) AS INTEGER) AS sales_month, sale_amount
      FROM enriched_sales) AS e
GROUP BY ROLLUP (catgroup, sales_year, sales_month)
"""

SELLER_TOTALS_SQL = f"""
SELECT sellerid, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum(pricepaid) AS DECIMAL(18,2)) AS revenue, CAST(sum(commission) AS DECIMAL(18,2)) AS commission,
       min(saletime) AS first_sale, max(saletime) AS last_sale
FROM {_SALES_ONCE} AS s GROUP BY sellerid
"""

BUYER_TOTALS_SQL = f"""
SELECT buyerid, count(*) AS purchases, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum(pricepaid) AS DECIMAL(18,2)) AS spend, count(DISTINCT eventid) AS events,
       count(DISTINCT sellerid) AS sellers, min(saletime) AS first_purchase, max(saletime) AS last_purchase
FROM {_SALES_ONCE} AS s GROUP BY buyerid
"""

EVENT_SALES_TOTALS_SQL = f"""
SELECT eventid, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum(pricepaid) AS DECIMAL(18,2)) AS revenue, CAST(sum(commission) AS DECIMAL(18,2)) AS commission,
       count(DISTINCT buyerid) AS buyers
FROM {_SALES_ONCE} AS s GROUP BY eventid
"""

SELLER_MONTHLY_PAYOUTS_SQL = f"""
SELECT sellerid, CAST(year(saletime) AS INTEGER) AS pay_year, CAST(month(saletime) AS INTEGER) AS pay_month,
       count(*) AS sales, CAST(sum(pricepaid) AS DECIMAL(18,2)) AS gross,
       CAST(sum(commission) AS DECIMAL(18,2)) AS commission, CAST(sum(pricepaid - commission) AS DECIMAL(18,2)) AS net
FROM {_SALES_ONCE} AS s GROUP BY 1, 2, 3
"""

TOP_EVENTS_BY_MONTH_SQL = f"""
WITH r AS (
    SELECT CAST(year(saletime) AS INTEGER) AS sale_year, CAST(month(saletime) AS INTEGER) AS sale_month, eventid,
           CAST(sum(pricepaid) AS DECIMAL(18,2)) AS revenue
    FROM {_SALES_ONCE} AS s GROUP BY 1, 2, 3
), k AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY sale_year, sale_month ORDER BY revenue DESC NULLS LAST, eventid)
                   AS INTEGER) AS event_rank
    FROM r
)
SELECT sale_year, sale_month, event_rank, eventid, revenue FROM k WHERE event_rank <= 5
"""

VENUE_FILL_RATE_SQL = f"""
WITH sold AS (SELECT eventid, sum(qtysold) AS sold FROM {_SALES_ONCE} AS s GROUP BY eventid),
seats AS (SELECT venueid, CAST(max(venueseats) AS INTEGER) AS seats FROM venue WHERE venueseats > 0 GROUP BY venueid),
pairs AS (SELECT DISTINCT eventid, venueid FROM performances)
SELECT p.eventid, p.venueid, CAST(coalesce(sold.sold, 0) AS BIGINT) AS tickets_sold, seats.seats,
       CAST(coalesce(sold.sold, 0) AS DOUBLE) / CAST(seats.seats AS DOUBLE) AS fill_rate
FROM pairs AS p LEFT JOIN sold ON sold.eventid = p.eventid LEFT JOIN seats ON seats.venueid = p.venueid
"""

LISTING_SELL_THROUGH_SQL = f"""
WITH sold AS (SELECT listid, sum(qtysold) AS sold FROM {_SALES_ONCE} AS s GROUP BY listid),
l AS (SELECT DISTINCT listid, numtickets FROM listing)
SELECT l.listid, l.numtickets, CAST(coalesce(sold.sold, 0) AS BIGINT) AS tickets_sold,
       CAST(l.numtickets - coalesce(sold.sold, 0) AS BIGINT) AS remaining,
       CASE WHEN l.numtickets IS NOT NULL THEN coalesce(sold.sold, 0) >= l.numtickets END AS sold_out
FROM l LEFT JOIN sold ON sold.listid = l.listid
"""

DAYS_TO_SALE_SQL = f"""
WITH l AS (SELECT DISTINCT listid, listtime FROM listing),
p AS (SELECT s.eventid, epoch_us(s.saletime) - epoch_us(l.listtime) AS micros
      FROM {_SALES_ONCE} AS s JOIN l ON l.listid = s.listid)
SELECT eventid, count(*) AS sales,
       CAST(sum(CAST(micros AS DECIMAL(20,0))) AS DOUBLE) / CAST(count(*) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS avg_hours,
       min(CAST(micros AS DOUBLE) / CAST(3600000000 AS DOUBLE)) AS min_hours,
       max(CAST(micros AS DOUBLE) / CAST(3600000000 AS DOUBLE)) AS max_hours
FROM p GROUP BY eventid
"""

WEEKDAY_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT dateid, day, holiday FROM calendar)
SELECT d.day, d.holiday, count(*) AS sales, CAST(sum(s.pricepaid) AS DECIMAL(18,2)) AS revenue
FROM {_SALES_ONCE} AS s LEFT JOIN d ON d.dateid = s.dateid
GROUP BY 1, 2
"""

STATE_FLOWS_SQL = f"""
WITH st AS (SELECT userid, CASE WHEN min(state) = max(state) THEN min(state) END AS state FROM users GROUP BY userid)
SELECT a.state AS seller_state, b.state AS buyer_state, count(*) AS sales,
       CAST(sum(s.pricepaid) AS DECIMAL(18,2)) AS revenue
FROM {_SALES_ONCE} AS s LEFT JOIN st AS a ON a.userid = s.sellerid LEFT JOIN st AS b ON b.userid = s.buyerid
GROUP BY 1, 2
"""

COMMISSION_RATE_OUTLIERS_SQL = f"""
WITH e AS (
    SELECT *, CAST(round(pricepaid * 0.15, 2) AS DECIMAL(8,2)) AS expected_commission
    FROM {_SALES_ONCE} AS s WHERE pricepaid > 0 AND commission IS NOT NULL
)
SELECT salesid, sellerid, pricepaid, commission, expected_commission,
       CAST(commission AS DOUBLE) / CAST(pricepaid AS DOUBLE) AS rate
FROM e WHERE abs(commission - expected_commission) > 0.01
"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT buyerid, CAST(date_trunc('month', saletime) AS DATE) AS month FROM {_SALES_ONCE} AS s),
c AS (SELECT buyerid, month, min(month) OVER (PARTITION BY buyerid) AS cohort_month FROM m)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS buyers
FROM c GROUP BY 1, 2
"""

SCALPER_DETECTION_SQL = f"""
WITH b AS (
    SELECT buyerid AS userid, eventid, min(saletime) AS first_purchase, CAST(sum(qtysold) AS BIGINT) AS tickets_bought
    FROM {_SALES_ONCE} AS s GROUP BY 1, 2
), l AS (SELECT DISTINCT listid, sellerid, eventid, listtime, numtickets FROM listing),
r AS (
    SELECT b.userid, b.eventid, count(*) AS relistings, CAST(sum(l.numtickets) AS BIGINT) AS tickets_relisted
    FROM b JOIN l ON l.sellerid = b.userid AND l.eventid = b.eventid AND l.listtime > b.first_purchase
    GROUP BY 1, 2
)
SELECT b.userid, b.eventid, b.first_purchase, b.tickets_bought, r.relistings, r.tickets_relisted
FROM b JOIN r ON r.userid = b.userid AND r.eventid = b.eventid
"""

LATE_CHANGE_REPORT_SQL = """
SELECT change_id, salesid, op, changed_at, captured_at,
       CAST((epoch_us(captured_at) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM sales_changes) AS c
WHERE epoch_us(captured_at) - epoch_us(changed_at) > 3600000000
"""

SILVER_SALES_DEDUP_SQL = "SELECT DISTINCT * FROM ticket_sales"

SELLER_COMMISSION_RECONCILIATION_SQL = f"""
WITH p AS (
    SELECT sellerid, CAST(year(saletime) AS INTEGER) AS pay_year, CAST(month(saletime) AS INTEGER) AS pay_month,
           commission, CAST(round(pricepaid * 0.15, 2) AS DECIMAL(8,2)) AS expected
    FROM {_SALES_ONCE} AS s WHERE pricepaid IS NOT NULL AND commission IS NOT NULL
)
SELECT sellerid, pay_year, pay_month, count(*) AS sales,
       CAST(sum(commission) AS DECIMAL(18,2)) AS commission,
       CAST(sum(expected) AS DECIMAL(18,2)) AS expected_commission,
       CAST(sum(commission) - sum(expected) AS DECIMAL(18,2)) AS difference,
       count(*) FILTER (WHERE abs(commission - expected) > 0.01) AS off_sales
FROM p GROUP BY 1, 2, 3
"""

PRICE_REALIZATION_BY_CATEGORY_MONTH_SQL = f"""
WITH g AS (SELECT DISTINCT e.eventid, c.catgroup FROM performances AS e LEFT JOIN category AS c ON c.catid = e.catid),
l AS (SELECT DISTINCT listid, priceperticket FROM listing),
t AS (
    SELECT g.catgroup, CAST(year(s.saletime) AS INTEGER) AS sale_year, CAST(month(s.saletime) AS INTEGER) AS sale_month,
           count(*) AS sales, CAST(sum(s.pricepaid) AS DECIMAL(18,2)) AS paid,
           CAST(sum(l.priceperticket * s.qtysold) AS DECIMAL(28,2)) AS listed
    FROM {_SALES_ONCE} AS s JOIN l ON l.listid = s.listid LEFT JOIN g ON g.eventid = s.eventid
    WHERE s.qtysold IS NOT NULL AND s.pricepaid IS NOT NULL AND l.priceperticket IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN listed <> 0 THEN CAST(paid AS DOUBLE) / CAST(listed AS DOUBLE) END AS realization FROM t
"""

BUYER_RFM_SCORES_SQL = """
WITH b AS (
    SELECT buyerid, max(saletime) AS last_purchase, count(*) AS purchases,
           CAST(coalesce(sum(pricepaid), 0) AS DECIMAL(18,2)) AS spend
    FROM (SELECT DISTINCT * FROM ticket_sales) AS s GROUP BY buyerid
)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY purchases) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY spend) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM b
"""
