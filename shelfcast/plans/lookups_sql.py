"""DuckDB reference queries for testing the lookup jobs."""

CURRENT_STOCK = """
SELECT product_id, product_name, category, current_stock,
       CASE WHEN last_updated = date_trunc('second', last_updated) THEN strftime(last_updated, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(last_updated, '%Y-%m-%d %H:%M:%S.%f') END AS last_updated
FROM products JOIN inventory USING (product_id)
"""

RECENT_SALES_TEMPLATE = """
SELECT *, {n_months} AS n_months FROM product_sales
WHERE product_id IS NOT NULL AND sale_date >= (SELECT max(sale_date) - to_months({n_months}) FROM product_sales)
"""

SALES_HISTORY = f"""
SELECT product_id, n_months,
       list(struct_pack(sale_date, qty_sold) ORDER BY sale_date, sale_id) AS records,
       sum(qty_sold)::BIGINT AS total_sold,
       round_even(sum(qty_sold)::DOUBLE / count(*) * 100, 0) / 100 AS avg_daily
FROM ({RECENT_SALES_TEMPLATE.format(n_months=6)})
GROUP BY product_id, n_months
"""

SUPPLIER_LEADTIME = """
SELECT product_id, supplier_id, lead_time_days, min_order_qty FROM suppliers
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY supplier_id) = 1
"""

TREND_TEMPLATE = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, n_months ORDER BY sale_date, sale_id) AS place,
           count(*) OVER (PARTITION BY product_id, n_months) AS n
    FROM ({sales})
), halves AS (
    SELECT product_id, n_months,
           (sum(qty_sold) FILTER (place <= n // 2))::DOUBLE / (n // 2) AS earlier,
           (sum(qty_sold) FILTER (place > n // 2))::DOUBLE / (n - n // 2) AS later,
           (sum(qty_sold) FILTER (n >= 7 AND place > n - 7))::DOUBLE / 7 AS last_week
    FROM placed GROUP BY product_id, n_months, n
)
SELECT product_id, n_months,
       if(earlier = 0, 0, round_even((later - earlier) / earlier * 100 * 100, 0) / 100) AS growth_rate,
       round_even(earlier * 100, 0) / 100 AS avg_first_half,
       round_even(later * 100, 0) / 100 AS avg_second_half,
       round_even(last_week * 100, 0) / 100 AS ma7_latest
FROM halves
"""

DEMAND_TREND = TREND_TEMPLATE.format(sales=RECENT_SALES_TEMPLATE.format(n_months=3))

SEASONALITY_PROFILE = """
WITH months AS (
    SELECT product_id, month(sale_date) AS month, sum(qty_sold)::DOUBLE / count(*) AS mean
    FROM product_sales WHERE product_id IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT product_id, list_reduce(list(mean ORDER BY month), lambda a, b: a + b) / count(*) AS baseline
    FROM months GROUP BY product_id
), indices AS (
    SELECT product_id, month, baseline, round_even(mean / nullif(baseline, 0) * 1000, 0) / 1000 AS season_index,
           ['Jan', 'Feb', 'Mar', 'Apr', 'Mei', 'Jun', 'Jul', 'Agu', 'Sep', 'Okt', 'Nov', 'Des'][month] AS month_name
    FROM months JOIN baselines USING (product_id)
)
SELECT product_id, round_even(baseline * 100, 0) / 100 AS overall_avg,
       first(month_name ORDER BY season_index DESC, month) FILTER (season_index IS NOT NULL) AS peak_month,
       max(season_index) AS peak_index,
       list(struct_pack(month_name, season_index) ORDER BY month) AS by_month
FROM indices GROUP BY product_id, baseline
"""

RISK_CLASS_TEMPLATE = """
SELECT *, round_even(current_stock / nullif(avg_daily, 0) * 10, 0) / 10 AS days_of_stock,
       CASE WHEN avg_daily = 0 THEN ['CRITICAL', 'OK', 'OVERSTOCK'][sign(current_stock) + 2]
            WHEN days_of_stock < lead_time_days THEN 'CRITICAL'
            WHEN days_of_stock < 1.5::DOUBLE * lead_time_days THEN 'WARNING'
            WHEN current_stock > avg_daily * 90 THEN 'OVERSTOCK'
            ELSE 'OK' END AS risk,
       list_position(['CRITICAL', 'WARNING', 'OVERSTOCK', 'OK'], risk) AS urgency
FROM ({positions})
"""

STOCK_POSITIONS = """
SELECT supplier_id, product_id, product_name, category, current_stock, lead_time_days,
       coalesce(mean_sold, 1) AS avg_daily
FROM suppliers JOIN products USING (product_id) JOIN inventory USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(qty_sold)::DOUBLE / count(*) AS mean_sold FROM product_sales GROUP BY product_id
) USING (product_id)
"""

RISK_RANKING = f"""
SELECT supplier_id, product_id, product_name, category, current_stock, days_of_stock, lead_time_days, risk,
       row_number() OVER (ORDER BY urgency, product_id, supplier_id) AS rank_no
FROM ({RISK_CLASS_TEMPLATE.format(positions=STOCK_POSITIONS)})
"""

RISK_BY_CATEGORY = f"""
SELECT * REPLACE (row_number() OVER (PARTITION BY category ORDER BY rank_no) AS rank_no),
       count(DISTINCT CASE WHEN risk IN ('CRITICAL', 'WARNING') THEN product_id END)
           OVER (PARTITION BY category) AS n_at_risk
FROM ({RISK_RANKING})
"""

REQUEST_ANSWERS = f"""
WITH requests AS (
    SELECT DISTINCT request_id, tool_name, product_id, category,
           CASE tool_name WHEN 'sales_history' THEN coalesce(n_months, 6)
                          WHEN 'demand_trend' THEN coalesce(n_months, 3) ELSE 0 END AS n_months
    FROM tool_requests
), asked_sales AS (
    SELECT * FROM (SELECT DISTINCT product_id, n_months FROM requests) JOIN product_sales USING (product_id)
    WHERE n_months >= 0
      AND sale_date >= (SELECT max(sale_date) FROM product_sales) - to_months(least(greatest(n_months, 0), 120000))
), answers AS (
    SELECT 'current_stock' AS tool_name, product_id, 0 AS n_months, current_stock::DOUBLE AS answer
    FROM ({CURRENT_STOCK})
    UNION ALL SELECT 'sales_history', product_id, n_months, sum(qty_sold) FROM asked_sales GROUP BY ALL
    UNION ALL SELECT 'supplier_leadtime', product_id, 0, lead_time_days FROM ({SUPPLIER_LEADTIME})
    UNION ALL SELECT 'demand_trend', product_id, n_months, growth_rate
              FROM ({TREND_TEMPLATE.format(sales="FROM asked_sales")})
    UNION ALL SELECT 'seasonality_profile', product_id, 0, peak_index FROM ({SEASONALITY_PROFILE})
), critical AS (SELECT category FROM ({RISK_RANKING}) WHERE risk = 'CRITICAL')
SELECT request_id, r.tool_name,
       CASE WHEN r.tool_name = 'risk_ranking' OR a.product_id IS NOT NULL THEN 'ok'
            WHEN r.tool_name IN ('current_stock', 'sales_history', 'supplier_leadtime', 'demand_trend',
                                 'seasonality_profile') THEN 'not_found'
            ELSE 'unknown_tool' END AS status,
       CASE WHEN r.tool_name = 'risk_ranking'
            THEN (SELECT count(*) FROM critical c WHERE r.category IS NULL OR c.category = r.category)
            ELSE a.answer END AS answer
FROM requests r
LEFT JOIN answers a ON a.tool_name = r.tool_name AND a.product_id = r.product_id AND a.n_months = r.n_months
"""

PRODUCT_OVERVIEW = f"""
SELECT product_id, product_name, category, current_stock, lead_time_days, min_order_qty, total_sold, avg_daily,
       growth_rate, ma7_latest, peak_month, peak_index, days_of_stock, risk
FROM products
LEFT JOIN inventory USING (product_id)
LEFT JOIN ({SUPPLIER_LEADTIME}) USING (product_id)
LEFT JOIN ({SALES_HISTORY}) USING (product_id)
LEFT JOIN ({DEMAND_TREND}) USING (product_id)
LEFT JOIN ({SEASONALITY_PROFILE}) USING (product_id)
LEFT JOIN (SELECT supplier_id, days_of_stock, risk FROM ({RISK_RANKING})) USING (supplier_id)
"""
