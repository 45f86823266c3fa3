"""DuckDB SQL reference implementations of the feature jobs, used by the tests to verify their output."""

from shelfcast.plans.loads_sql import TABLES_FROM_FEED

ENRICHED_SALES = """
SELECT sale_id, product_id, sale_date, qty_sold, weather_condition, is_holiday_promo, price_at_sale, category
FROM product_sales JOIN sales_context USING (sale_id) JOIN products USING (product_id)
"""

LAGS_TEMPLATE = """
SELECT *, month(sale_date)::INT AS month, weekofyear(sale_date)::INT AS week_of_year,
       lag(qty_sold, 7) OVER series AS lag_1_week, lag(qty_sold, 28) OVER series AS lag_4_week,
       CASE WHEN count(*) OVER earlier >= 7 THEN avg(qty_sold) OVER earlier END AS rolling_avg_4w,
       CASE WHEN count(*) OVER earlier >= 7 THEN stddev_samp(qty_sold) OVER earlier END AS rolling_std_4w
FROM ({sales}) WHERE product_id IS NOT NULL
WINDOW series AS (PARTITION BY product_id ORDER BY sale_date, sale_id),
       earlier AS (PARTITION BY product_id ORDER BY sale_date, sale_id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

LAG_FEATURES = LAGS_TEMPLATE.format(sales="FROM product_sales")

FEATURE_ROWS = f"""
SELECT *, price_at_sale::DOUBLE AS price, qty_sold AS target
FROM ({LAGS_TEMPLATE.format(sales=ENRICHED_SALES)})
WHERE lag_4_week IS NOT NULL AND price_at_sale IS NOT NULL
"""

LABELLED_SALES = f"""
SELECT *, coalesce(weather_condition, 'unknown') AS weather_label, coalesce(category, 'unknown') AS category_label
FROM ({ENRICHED_SALES})
"""

MATRIX_TEMPLATE = f"""
SELECT sale_id, product_id, sale_date, month, week_of_year, is_holiday_promo, weather_encoded, price,
       lag_1_week, lag_4_week, rolling_avg_4w, rolling_std_4w, category_encoded, target
FROM ({FEATURE_ROWS}) JOIN (
    SELECT sale_id, (dense_rank() OVER ({{partition}} ORDER BY weather_label) - 1)::INT AS weather_encoded,
           (dense_rank() OVER ({{partition}} ORDER BY category_label) - 1)::INT AS category_encoded
    FROM ({LABELLED_SALES})
) USING (sale_id)
"""

FEATURE_MATRIX = MATRIX_TEMPLATE.format(partition="")

PRODUCT_MATRICES = MATRIX_TEMPLATE.format(partition="PARTITION BY product_id")

FEED_FEATURE_MATRIX = f"WITH {TABLES_FROM_FEED} FROM ({FEATURE_MATRIX})"

CLASSES_TEMPLATE = f"""
SELECT coalesce(list_sort(list(DISTINCT weather_label)), []) AS weathers,
       coalesce(list_sort(list(DISTINCT category_label)), []) AS categories
FROM ({LABELLED_SALES}) WHERE {{condition}}
"""

CLASSES = CLASSES_TEMPLATE.format(condition="true")

ENCODERS = f"""
SELECT column_name, classes, map(classes, range(len(classes))::INT[]) AS mapping
FROM (
    SELECT unnest(['weather_condition', 'category']) AS column_name, unnest([weathers, categories]) AS classes
    FROM ({CLASSES})
)
"""

ENCODED_FEED = f"""
WITH classes AS ({CLASSES})
SELECT *, weather_encoded IS NULL OR category_encoded IS NULL AS has_unseen FROM (
    SELECT row_id,
           list_position((SELECT weathers FROM classes), coalesce(weather_condition, 'unknown')) - 1 AS weather_encoded,
           list_position((SELECT categories FROM classes), coalesce(category, 'unknown')) - 1 AS category_encoded
    FROM store_feed
)
"""

IS_IN_LAST_WEEK = "sale_date > (SELECT max(sale_date) - 7 FROM product_sales)"

EXTENDED_MATRIX = f"""
WITH classes AS ({CLASSES_TEMPLATE.format(condition="NOT " + IS_IN_LAST_WEEK)})
SELECT matrix.* REPLACE (
           list_position((SELECT weathers FROM classes), weather_label) - 1 AS weather_encoded,
           list_position((SELECT categories FROM classes), category_label) - 1 AS category_encoded
       ), {IS_IN_LAST_WEEK} AS is_appended
FROM ({FEATURE_MATRIX}) matrix
JOIN (SELECT sale_id, weather_label, category_label FROM ({LABELLED_SALES})) USING (sale_id)
"""

SPLIT_TEMPLATE = """
SELECT *, if(5 * (rank() OVER (ORDER BY sale_date) - 1) < 4 * count(*) OVER (), 'train', 'test') AS split
FROM ({rows})
"""

SPLIT_ROWS = SPLIT_TEMPLATE.format(rows=FEATURE_ROWS)

CHRONOLOGICAL_SPLIT = (
    f"SELECT sale_id, product_id, sale_date, split FROM ({SPLIT_ROWS})"
)

DROP_REPORT = f"""
SELECT product_id, count(*) AS n_sales, count(*) FILTER (place IS NULL) AS n_unmatched,
       count(*) FILTER (place <= 28) AS n_warmup,
       count(*) FILTER (place > 28 AND price_at_sale IS NULL) AS n_no_price,
       count(price_at_sale) FILTER (place > 28) AS n_features
FROM product_sales LEFT JOIN (
    SELECT sale_id, price_at_sale, row_number() OVER (PARTITION BY product_id ORDER BY sale_date, sale_id) AS place
    FROM ({ENRICHED_SALES})
) USING (sale_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""
