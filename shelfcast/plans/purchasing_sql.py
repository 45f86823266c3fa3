"""DuckDB reference queries for testing the purchasing jobs."""

from shelfcast.plans.forecasts_sql import LEAD_TIME_FORECAST, REASONS
from shelfcast.plans.lookups_sql import (
    RECENT_SALES_TEMPLATE,
    RISK_RANKING,
    SUPPLIER_LEADTIME,
)

EXPECTED_DEMAND = """
SELECT DISTINCT product_id, category, count(qty_sold) OVER own AS n_rows,
       if(count(qty_sold) OVER own < 28, avg(qty_sold) OVER pooled, avg(qty_sold) OVER own) AS daily_demand,
       count(qty_sold) OVER own < 28 AS is_fallback
FROM products LEFT JOIN product_sales USING (product_id)
WINDOW own AS (PARTITION BY product_id), pooled AS (PARTITION BY category)
"""

SAFETY_STOCK = f"""
SELECT *, 1.65::DOUBLE * demand_std * sqrt(lead_time_days) AS safety_stock FROM (
    SELECT product_id, greatest(lead_time_days, 0) AS lead_time_days, count(qty_sold) AS n_rows,
           coalesce(stddev_samp(qty_sold), 0) AS demand_std
    FROM ({SUPPLIER_LEADTIME}) LEFT JOIN ({RECENT_SALES_TEMPLATE.format(n_months=6)}) USING (product_id)
    GROUP BY ALL
)
"""

AVERAGE_FORECASTS = f"""
SELECT product_id, current_stock, reserve.lead_time_days, coalesce(min_order_qty, 1) AS min_order_qty,
       coalesce(daily_demand, 0) * reserve.lead_time_days AS forecasted_demand, safety_stock
FROM inventory
JOIN ({EXPECTED_DEMAND}) USING (product_id)
JOIN ({SUPPLIER_LEADTIME}) USING (product_id)
JOIN ({SAFETY_STOCK}) reserve USING (product_id)
"""

ORDERS_TEMPLATE = """
SELECT *, if(forecasted_demand + safety_stock - current_stock < 1e-6, 0,
             forecasted_demand + safety_stock - current_stock) AS net_requirement,
       net_requirement > 0 AS needs_order,
       greatest(ceil(round(net_requirement, 6))::BIGINT, min_order_qty) AS reorder_qty
FROM ({forecasts})
"""

REORDER_QUANTITY = ORDERS_TEMPLATE.format(forecasts=AVERAGE_FORECASTS)

BUDGET = f"""
SELECT category, risk, count(*) AS n_products, count(*) FILTER (needs_order) AS n_orders,
       sum(if(needs_order, reorder_qty, 0))::BIGINT AS order_units,
       coalesce(sum(reorder_qty * unit_price) FILTER (needs_order), 0)::DECIMAL(38, 2) AS order_value,
       count(*) FILTER (needs_order AND unit_price IS NULL) AS n_unpriced
FROM ({REORDER_QUANTITY})
JOIN products USING (product_id)
JOIN (SELECT product_id, arg_min(risk, supplier_id) AS risk FROM ({RISK_RANKING}) GROUP BY ALL) USING (product_id)
GROUP BY ALL
"""

BEST_FORECASTS = f"""
SELECT product_id, current_stock, lead_time_days, min_order_qty,
       if(predicted_demand IS NULL, 'average', 'model') AS forecast_source,
       coalesce(predicted_demand, forecasted_demand) AS forecasted_demand, confidence_low, confidence_high, safety_stock
FROM ({AVERAGE_FORECASTS}) LEFT JOIN ({LEAD_TIME_FORECAST}) USING (product_id)
"""

RECOMMENDATIONS = f"""
SELECT orders.*, if(forecast_source = 'model', coalesce(reasons, []), []) AS reasons
FROM ({ORDERS_TEMPLATE.format(forecasts=BEST_FORECASTS)}) orders LEFT JOIN ({REASONS}) USING (product_id)
"""

SERVICE_LEVELS = f"""
WITH span AS (SELECT max(sale_date) AS last_day, (max(sale_date) - to_months(3))::DATE AS cutoff FROM product_sales),
known AS (FROM product_sales WHERE sale_date <= (SELECT cutoff FROM span)),
plans AS (
    WITH product_sales AS (FROM known)
    SELECT product_id, category, lead_time_days, coalesce(daily_demand, 0) * lead_time_days + safety_stock AS cover
    FROM ({SAFETY_STOCK}) JOIN ({EXPECTED_DEMAND}) USING (product_id) WHERE lead_time_days > 0
), periods AS (
    SELECT *, (SELECT cutoff + 1 FROM span)
              + lead_time_days * unnest(range((SELECT last_day - cutoff FROM span) // lead_time_days))::INT AS first_day
    FROM plans
), trials AS (
    SELECT category, sum(qty_sold) - cover < 1e-6 AS is_covered
    FROM periods JOIN product_sales USING (product_id)
    WHERE sale_date >= first_day AND sale_date < first_day + lead_time_days
    GROUP BY product_id, first_day, category, cover
)
SELECT category, count(*) AS n_periods, count(*) FILTER (is_covered) AS n_covered,
       n_covered / n_periods AS service_level
FROM trials GROUP BY category
"""
