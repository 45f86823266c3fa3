"""DuckDB reference queries for testing the model-independent parts of training and evaluation."""

from shelfcast.plans.feature_sets_sql import SPLIT_ROWS, SPLIT_TEMPLATE

STORE_FORECAST_ERROR = """
SELECT if(grouping(category) = 1, 'overall', 'category') AS scope, category, count(*) AS n_rows,
       count(*) FILTER (units_sold = 0) AS n_zero,
       avg(abs(units_sold - demand_forecast) / abs(units_sold::DOUBLE)) FILTER (units_sold <> 0) AS mape
FROM store_feed WHERE units_sold IS NOT NULL AND demand_forecast IS NOT NULL
GROUP BY ROLLUP (category)
"""

TRAINING_ROWS = f"""
SELECT * REPLACE (coalesce(category, 'unknown') AS category),
       (3 - date_diff('month', sale_date, max(sale_date) OVER ()))::INT AS fold,
       date_trunc('month', sale_date)::DATE AS test_month
FROM ({SPLIT_ROWS})
"""

BASELINE_ERRORS = f"""
SELECT fold, category, baseline, test_month, count(*) AS n_rows, count(*) FILTER (target = 0) AS n_zero,
       avg(abs(target - forecast)) AS mae, avg(abs(target - forecast) / abs(target)) FILTER (target <> 0) AS mape
FROM (UNPIVOT ({TRAINING_ROWS}) ON lag_1_week, lag_4_week, rolling_avg_4w INTO NAME baseline VALUE forecast)
WHERE fold >= 1 GROUP BY ALL
"""

# Holdout rows for the models trained per `key`, with two baseline forecasts for comparison.
HELD_OUT_TEMPLATE = f"""
SELECT sale_id, product_id, category, sale_date, target, rolling_avg_4w,
       count(*) FILTER (split = 'train') OVER model AS n_train,
       avg(target) FILTER (split = 'train') OVER model AS mean_train_target
FROM ({TRAINING_ROWS}) WINDOW model AS (PARTITION BY {{key}})
QUALIFY split = 'test' AND n_train >= {{min_rows}}
"""

CATEGORY_HELD_OUT = HELD_OUT_TEMPLATE.format(key="category", min_rows=1)

PRODUCT_HELD_OUT = HELD_OUT_TEMPLATE.format(key="product_id", min_rows=180)

BACKTEST_ROWS = f"""
SELECT sale_id, fold, test_month, product_id, category, sale_date, target, rolling_avg_4w,
       count(*) OVER earlier AS n_train, avg(target) OVER earlier AS mean_train_target
FROM ({TRAINING_ROWS})
WINDOW earlier AS (PARTITION BY category ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY fold >= 1 AND n_train > 0
"""

TUNING_SIZES = f"""
SELECT category, count(*) FILTER (split = 'train') AS n_fit, count(*) FILTER (split = 'test') AS n_validation
FROM ({SPLIT_TEMPLATE.format(rows=f"SELECT * EXCLUDE (split) FROM ({TRAINING_ROWS}) WHERE split = 'train'")})
GROUP BY category HAVING n_fit > 0 AND bool_or(split = 'test' AND target <> 0)
"""
