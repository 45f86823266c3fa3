"""DuckDB SQL reference queries used by the tests to validate the report jobs."""

from shelfcast.plans.feature_sets_sql import ENRICHED_SALES
from shelfcast.plans.loads_sql import FEED_DAYS, TABLES_FROM_FEED
from shelfcast.plans.lookups_sql import (
    RECENT_SALES_TEMPLATE,
    RISK_CLASS_TEMPLATE,
    RISK_RANKING,
    SUPPLIER_LEADTIME,
)

LEADERBOARD = """
SELECT product_id, count(*) AS n_days, sum(qty_sold)::BIGINT AS total_sold, total_sold / n_days AS avg_daily,
       row_number() OVER (ORDER BY sum(qty_sold) DESC, product_id) AS rank_no
FROM product_sales WHERE product_id IS NOT NULL GROUP BY product_id
"""

LOW_STOCK = """
SELECT supplier_id, product_id, product_name, category, current_stock, lead_time_days, min_order_qty,
       row_number() OVER (ORDER BY current_stock, product_id, supplier_id) AS rank_no
FROM suppliers JOIN products USING (product_id) JOIN inventory USING (product_id)
"""

MOVING_AVERAGE = f"""
SELECT sale_id, product_id, sale_date, qty_sold,
       CASE WHEN count(*) OVER last_seven = 7 THEN avg(qty_sold) OVER last_seven END AS ma7
FROM ({RECENT_SALES_TEMPLATE.format(n_months=3)})
WINDOW last_seven AS (PARTITION BY product_id ORDER BY sale_date, sale_id ROWS 6 PRECEDING)
"""

MONTHLY_DEMAND = """
SELECT product_id, month(sale_date)::INT AS month, count(*) AS n_rows, avg(qty_sold) AS avg_qty
FROM product_sales WHERE product_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_GROWTH = """
WITH averaged AS (
    SELECT *, CASE WHEN count(*) OVER four_weeks = 28 THEN avg(qty_sold) OVER four_weeks END AS mean
    FROM product_sales WHERE product_id IS NOT NULL
    WINDOW four_weeks AS (PARTITION BY product_id ORDER BY sale_date, sale_id ROWS 27 PRECEDING)
), months AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start, sum(qty_sold)::BIGINT AS total_sold,
           last(mean ORDER BY sale_date, sale_id) AS ma_4w
    FROM averaged GROUP BY ALL
)
SELECT m.product_id, m.month_start, m.total_sold, p.total_sold AS previous_total,
       (m.total_sold - p.total_sold) / nullif(p.total_sold, 0) * 100 AS growth_pct, m.ma_4w
FROM months m LEFT JOIN months p ON p.product_id = m.product_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""

MONTHLY_CHANGE = """
WITH months AS (
    SELECT product_id, months_ago, avg(qty_sold) AS sold, avg(is_holiday_promo::INT) AS promo,
           avg(price_at_sale) AS price
    FROM (
        SELECT *, date_diff('month', sale_date, (SELECT max(sale_date) FROM product_sales)) AS months_ago
        FROM product_sales LEFT JOIN sales_context USING (sale_id)
    ) GROUP BY ALL
)
SELECT product_id, n.sold AS avg_now, b.sold AS avg_before, n.sold / nullif(b.sold, 0) AS sales_ratio,
       n.promo AS promo_share_now, b.promo AS promo_share_before, n.price AS price_now, b.price AS price_before,
       old_n.sold / nullif(old_b.sold, 0) AS last_year_ratio
FROM (FROM months WHERE months_ago = 0) n
JOIN (FROM months WHERE months_ago = 1) b USING (product_id)
LEFT JOIN (FROM months WHERE months_ago = 12) old_n USING (product_id)
LEFT JOIN (FROM months WHERE months_ago = 13) old_b USING (product_id)
"""

SORTED_QUANTITIES = f"""
SELECT category, is_holiday_promo, list(qty_sold ORDER BY qty_sold) AS sold FROM ({ENRICHED_SALES}) GROUP BY ALL
"""

DAILY_POSITIONS = f"""
SELECT product_id, sale_date, current_stock, lead_time_days,
       (sum(qty_sold) OVER so_far)::DOUBLE / count(*) OVER so_far AS avg_daily
FROM ({FEED_DAYS}) JOIN ({SUPPLIER_LEADTIME}) USING (product_id)
WINDOW so_far AS (PARTITION BY product_id ORDER BY sale_date)
"""

RISK_HISTORY = f"""
SELECT product_id, sale_date, current_stock, avg_daily, days_of_stock, lead_time_days, risk,
       lag(risk) OVER (PARTITION BY product_id ORDER BY sale_date) AS previous_risk
FROM ({RISK_CLASS_TEMPLATE.format(positions=DAILY_POSITIONS)})
"""

FEED_RISK_RANKING = f"WITH {TABLES_FROM_FEED} FROM ({RISK_RANKING})"
