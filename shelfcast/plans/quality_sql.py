"""DuckDB reference queries for testing the data quality checks."""

from shelfcast.plans.loads_sql import (
    FEED_CONTEXT,
    FEED_PRODUCTS,
    FEED_SALES,
    FEED_STOCK,
    FEED_SUPPLIERS,
    VALIDATED_FEED,
)

FEED_PROFILE = """
SELECT count(*) AS n_rows, count(DISTINCT product_id) AS n_products, count(DISTINCT store_id) AS n_stores,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM store_feed
"""

EXACT_MONTHLY_PROFILE = """
SELECT month_start, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       count(DISTINCT store_id) AS n_stores,
       count(DISTINCT (product_id, sale_date)) FILTER (product_id IS NOT NULL) AS n_product_days
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM store_feed WHERE sale_date IS NOT NULL)
GROUP BY ROLLUP (month_start)
"""

REJECTED_ROWS = f"SELECT row_id, product_id, sale_date, reason FROM ({VALIDATED_FEED}) WHERE reason IS NOT NULL"

LATEST_REPORTS = """
SELECT store_id, product_id, sale_date, row_id, inventory_level, units_sold, price, count(*) OVER report AS n_reports
FROM store_feed WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
WINDOW report AS (PARTITION BY store_id, product_id, sale_date)
QUALIFY row_number() OVER (report ORDER BY received_at DESC, row_id DESC) = 1
"""

RECONCILIATION = f"""
SELECT product_id, count(*) FILTER (old.qty_sold = new.qty_sold) AS n_equal,
       count(*) FILTER (old.qty_sold <> new.qty_sold) AS n_different,
       count(*) - count(new.qty_sold) AS n_only_stored, count(*) - count(old.qty_sold) AS n_only_reported,
       coalesce(sum(old.qty_sold), 0)::BIGINT AS stored_units, coalesce(sum(new.qty_sold), 0)::BIGINT AS reported_units
FROM (SELECT product_id, sale_date, sum(qty_sold) AS qty_sold FROM product_sales GROUP BY ALL) old
FULL JOIN ({FEED_SALES}) new USING (product_id, sale_date)
WHERE product_id IS NOT NULL
  AND sale_date BETWEEN (SELECT min(sale_date) FROM store_feed) AND (SELECT max(sale_date) FROM store_feed)
  AND sale_date BETWEEN (SELECT min(sale_date) FROM product_sales) AND (SELECT max(sale_date) FROM product_sales)
GROUP BY product_id
"""

PARSED_LINES = r"""
WITH fielded AS (
    SELECT *, list_transform(
        regexp_extract_all(
            ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), ',("(?:[^"]|"")*"|[^,]*)', 1
        ),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header FROM csv_lines)
), picked AS (
    SELECT line_id, file_name, line_text, len(fields) = len(names) AS has_all_fields, list_transform(
        list_transform(
            ['Date', 'Store ID', 'Product ID', 'Category', 'Inventory Level', 'Units Sold', 'Price', 'Discount',
             'Weather Condition', 'Holiday/Promotion', 'Competitor Pricing', 'Seasonality'],
            lambda name: fields[list_position(names, name)]
        ),
        lambda field: CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field END
    ) AS v
    FROM fielded JOIN (SELECT file_name, fields AS names FROM fielded WHERE is_header) USING (file_name)
    WHERE NOT is_header AND line_text <> ''
), shaped AS (
    SELECT *, list_transform(v, lambda x: regexp_extract(x, '^-?[0-9]+$')) AS whole,
           list_transform(v, lambda x: regexp_extract(x, '^-?[0-9]+(\.[0-9][0-9]?)?$')) AS fraction
    FROM picked
)
SELECT line_id, line_text, file_name,
       CASE WHEN regexp_full_match(v[1], '\d{4}-\d\d-\d\d') AND v[1] >= '0001' THEN try_cast(v[1] AS DATE) END
           AS sale_date,
       v[2] AS store_id, v[3] AS product_id, v[4] AS category,
       try_cast(whole[5] AS INT) AS inventory_level, try_cast(whole[6] AS INT) AS units_sold,
       try_cast(fraction[7] AS DECIMAL(10, 2)) AS price, try_cast(fraction[8] AS DECIMAL(5, 2)) AS discount,
       v[9] AS weather_condition, try_cast(whole[10] AS INT) AS holiday_promo,
       try_cast(fraction[11] AS DECIMAL(10, 2)) AS competitor_pricing, v[12] AS seasonality,
       CASE WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
            WHEN NOT has_all_fields THEN 'field_count'
            WHEN v[1] IS NOT NULL AND sale_date IS NULL THEN 'bad_date'
            WHEN list_count(list_select(v, [5, 6, 7, 8, 10, 11]))
                 > list_count([inventory_level, units_sold, price, discount, holiday_promo, competitor_pricing])
            THEN 'bad_number' END AS reason
FROM shaped
"""

REJECTED_LINES = f"SELECT file_name, line_text, reason FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"

RULE_COUNTS = """
UNPIVOT (
    SELECT 'products' AS table_name, count(*) - count(DISTINCT product_id) AS duplicate_key,
           count(*) FILTER (product_id IS NULL OR product_name IS NULL) AS null_required,
           count(*) FILTER (length(product_id) > 50 OR length(product_name) > 200 OR length(category) > 100)
               AS too_long,
           NULL::BIGINT AS orphan
    FROM products
    UNION ALL
    SELECT 'product_sales', count(*) - count(DISTINCT sale_id),
           count(*) FILTER (sale_id IS NULL OR sale_date IS NULL OR qty_sold IS NULL),
           count(*) FILTER (length(product_id) > 50),
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
    FROM product_sales
    UNION ALL
    SELECT 'inventory', count(*) - count(DISTINCT product_id),
           count(*) FILTER (product_id IS NULL OR current_stock IS NULL), count(*) FILTER (length(product_id) > 50),
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
    FROM inventory
    UNION ALL
    SELECT 'suppliers', count(*) - count(DISTINCT supplier_id),
           count(*) FILTER (supplier_id IS NULL OR lead_time_days IS NULL), count(*) FILTER (length(product_id) > 50),
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
    FROM suppliers
    UNION ALL
    SELECT 'sales_context', count(*) - count(DISTINCT sale_id),
           count(*) FILTER (sale_id IS NULL OR is_holiday_promo IS NULL),
           count(*) FILTER (length(weather_condition) > 50 OR length(seasonality) > 20),
           count(sale_id) FILTER (sale_id NOT IN (SELECT sale_id FROM product_sales))
    FROM sales_context
) ON duplicate_key, null_required, too_long, orphan INTO NAME rule_name VALUE n_rows
"""

CONSTRAINT_VIOLATIONS = f"""
WITH all_products AS (FROM products UNION ALL BY NAME ({FEED_PRODUCTS})),
     all_sales AS (FROM product_sales UNION ALL BY NAME ({FEED_SALES})),
     all_stock AS (FROM inventory UNION ALL BY NAME ({FEED_STOCK})),
     all_suppliers AS (FROM suppliers UNION ALL BY NAME ({FEED_SUPPLIERS})),
     all_context AS (FROM sales_context UNION ALL BY NAME ({FEED_CONTEXT}))
SELECT table_name, rule_name, stored.n_rows AS n_stored, appended.n_rows AS n_after_append
FROM ({RULE_COUNTS}) stored JOIN (
    WITH products AS (FROM all_products), product_sales AS (FROM all_sales), inventory AS (FROM all_stock),
         suppliers AS (FROM all_suppliers), sales_context AS (FROM all_context)
    FROM ({RULE_COUNTS})
) appended USING (table_name, rule_name)
"""

ROW_COUNTS = """
SELECT 'product_sales' AS table_name, count(*) AS n_rows, max(sale_date) AS latest_date FROM product_sales
UNION ALL SELECT 'products', count(*), NULL FROM products
UNION ALL SELECT 'inventory', count(*), NULL FROM inventory
UNION ALL SELECT 'suppliers', count(*), NULL FROM suppliers
UNION ALL SELECT 'sales_context', count(*), NULL FROM sales_context
"""

CALENDAR_GAPS = """
WITH spans AS (
    SELECT product_id, min(sale_date) AS first_day, (SELECT max(sale_date) FROM product_sales) AS last_day
    FROM product_sales WHERE product_id IS NOT NULL GROUP BY product_id
), expected AS (
    SELECT product_id, last_day, first_day + unnest(range(last_day - first_day + 1))::INT AS sale_date FROM spans
), missing AS (
    SELECT *, sale_date - (row_number() OVER (PARTITION BY product_id ORDER BY sale_date))::INT AS run
    FROM expected ANTI JOIN product_sales USING (product_id, sale_date)
)
SELECT product_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INT AS n_days,
       bool_or(sale_date = last_day) AS is_open
FROM missing GROUP BY product_id, run
"""

CONTEXT_PREVIEW = """
SELECT sale_id, product_id, (row_number() OVER (PARTITION BY product_id ORDER BY sale_date, sale_id))::INT AS row_no,
       sale_date, qty_sold, weather_condition, is_holiday_promo
FROM product_sales JOIN sales_context USING (sale_id)
WHERE product_id IS NOT NULL QUALIFY row_no <= 5
"""
