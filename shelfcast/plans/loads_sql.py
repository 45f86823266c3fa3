"""DuckDB reference queries for testing the load and merge jobs."""

EXACT_MEAN_TEMPLATE = """(
    sign(sum({name})) * (
        (2 * abs(sum({name}) * 100)::HUGEINT + count({name})) // (2 * count({name}))
        - ((2 * abs(sum({name}) * 100)::HUGEINT) % (4 * count({name})) = count({name}))::INT
    )
)::DECIMAL(12, 0) * 0.01"""

FEED_PRODUCTS = f"""
SELECT product_id, category || ' Item ' || product_id AS product_name, category, unit_price
FROM (
    SELECT product_id, first(category ORDER BY row_id) FILTER (category IS NOT NULL) AS category,
           ({EXACT_MEAN_TEMPLATE.format(name="price")})::DECIMAL(10, 2) AS unit_price
    FROM store_feed WHERE product_id IS NOT NULL GROUP BY product_id
)
"""

FEED_DAYS = f"""
SELECT product_id, sale_date, row_number() OVER (ORDER BY product_id, sale_date) AS sale_id,
       coalesce(sum(units_sold), 0)::BIGINT AS qty_sold,
       coalesce(sum(inventory_level), 0)::BIGINT AS current_stock,
       first(weather_condition ORDER BY votes DESC, weather_condition) AS weather_condition,
       coalesce(max(holiday_promo) <> 0, false) AS is_holiday_promo,
       ({EXACT_MEAN_TEMPLATE.format(name="price")})::DECIMAL(10, 2) AS price_at_sale,
       ({EXACT_MEAN_TEMPLATE.format(name="discount")})::DECIMAL(5, 2) AS discount_pct,
       ({EXACT_MEAN_TEMPLATE.format(name="competitor_pricing")})::DECIMAL(10, 2) AS competitor_pricing,
       first(seasonality ORDER BY row_id) FILTER (seasonality IS NOT NULL) AS seasonality
FROM (
    SELECT *, count(weather_condition) OVER (PARTITION BY product_id, sale_date, weather_condition) AS votes
    FROM store_feed WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
)
GROUP BY product_id, sale_date
"""

FEED_SALES = f"SELECT product_id, sale_date, sale_id, qty_sold FROM ({FEED_DAYS})"

FEED_CONTEXT = f"SELECT * EXCLUDE (product_id, sale_date, qty_sold, current_stock) FROM ({FEED_DAYS})"

FEED_STOCK = f"""
SELECT product_id, current_stock FROM ({FEED_DAYS}) WHERE sale_date = (SELECT max(sale_date) FROM store_feed)
"""

FEED_SUPPLIERS = f"""
WITH policies(category, shortest, longest, minimums) AS (VALUES
    ('Groceries', 3, 7, [10, 20, 50]), ('Toys', 7, 14, [5, 10, 20]), ('Electronics', 14, 21, [1, 5, 10]),
    ('Furniture', 14, 21, [1, 2, 5]), ('Clothing', 7, 14, [10, 20, 50])
)
SELECT product_id, category, row_number() OVER (ORDER BY product_id) AS supplier_id,
       (coalesce(shortest, 7)
        + ('0x' || md5('42:lead:' || product_id)[:8])::BIGINT % coalesce(longest - shortest + 1, 8))::INT
           AS lead_time_days,
       coalesce(minimums[1 + ('0x' || md5('42:moq:' || product_id)[:8])::BIGINT % 3], 10) AS min_order_qty
FROM ({FEED_PRODUCTS}) LEFT JOIN policies USING (category)
"""

# CTEs that shadow four of the stored tables with data derived from the feed.
TABLES_FROM_FEED = f"""
products AS ({FEED_PRODUCTS}), product_sales AS ({FEED_SALES}),
sales_context AS ({FEED_CONTEXT}), inventory AS ({FEED_STOCK})
"""

VALIDATED_FEED = """
SELECT * EXCLUDE (own_reason),
       coalesce(own_reason, CASE WHEN count(category) FILTER (own_reason IS NULL) OVER (PARTITION BY product_id) = 0
                                 THEN 'no_category' END) AS reason
FROM (
    SELECT *, CASE WHEN product_id IS NULL THEN 'missing_product'
                   WHEN sale_date IS NULL THEN 'missing_date'
                   WHEN length(product_id) > 50 OR length(weather_condition) > 50 OR length(category) > 100
                        OR length(seasonality) > 20 THEN 'too_long' END AS own_reason
    FROM store_feed
)
"""

REFRESH_TOTALS = f"""
SELECT table_name, rows_before, rows_after, coalesce(summed, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'products' AS table_name, count(*) AS rows_before FROM products
    UNION ALL SELECT 'product_sales', count(*) FROM product_sales
    UNION ALL SELECT 'inventory', count(*) FROM inventory
    UNION ALL SELECT 'suppliers', count(*) FROM suppliers
    UNION ALL SELECT 'sales_context', count(*) FROM sales_context
) JOIN (
    WITH kept AS (FROM ({VALIDATED_FEED}) WHERE reason IS NULL)
    FROM (
        WITH store_feed AS (FROM kept)
        SELECT 'products' AS table_name, count(*) AS rows_after, sum(unit_price) AS summed FROM ({FEED_PRODUCTS})
        UNION ALL SELECT 'product_sales', count(*), sum(qty_sold)::BIGINT FROM ({FEED_SALES})
        UNION ALL SELECT 'inventory', count(*), sum(current_stock)::BIGINT FROM ({FEED_STOCK})
        UNION ALL SELECT 'suppliers', count(*), sum(supplier_id)::BIGINT FROM ({FEED_SUPPLIERS})
        UNION ALL SELECT 'sales_context', count(*), sum(price_at_sale) FROM ({FEED_CONTEXT})
    )
) USING (table_name)
"""

MERGED_SALES = f"""
WITH totals AS (SELECT product_id, sale_date, qty_sold AS total FROM ({FEED_SALES}))
SELECT sale_id, product_id, sale_date, coalesce(total, qty_sold) AS qty_sold,
       CASE WHEN total <> product_sales.qty_sold THEN 'updated' ELSE 'kept' END AS outcome
FROM product_sales LEFT JOIN totals USING (product_id, sale_date)
QUALIFY total IS NULL OR sale_id = min(sale_id) OVER (PARTITION BY product_id, sale_date)
UNION ALL
SELECT (SELECT coalesce(max(sale_id), 0) FROM product_sales) + row_number() OVER (ORDER BY product_id, sale_date),
       product_id, sale_date, total, 'inserted'
FROM totals ANTI JOIN product_sales USING (product_id, sale_date)
"""

MERGED_PRODUCTS = f"""
WITH offered AS (FROM ({FEED_PRODUCTS}) WHERE coalesce(length(category), 0) <= 100)
SELECT product_id, p.product_name, coalesce(p.category, o.category) AS category,
       coalesce(o.unit_price, p.unit_price) AS unit_price,
       CASE WHEN p.category IS NULL AND o.category IS NOT NULL THEN 'updated'
            WHEN o.unit_price IS NOT NULL AND o.unit_price IS DISTINCT FROM p.unit_price THEN 'updated'
            ELSE 'kept' END AS outcome
FROM products p LEFT JOIN offered o USING (product_id)
UNION ALL
SELECT *, 'inserted' FROM offered ANTI JOIN products USING (product_id)
WHERE product_name IS NOT NULL AND length(product_id) <= 50
"""

MERGED_INVENTORY = """
WITH counts AS (
    SELECT product_id, coalesce(sum(inventory_level), 0)::BIGINT AS new_stock, max(received_at) AS new_stamp
    FROM store_feed WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY product_id, sale_date
    QUALIFY sale_date = max(sale_date) OVER (PARTITION BY product_id)
)
SELECT product_id, if(outcome = 'kept', current_stock, new_stock) AS current_stock,
       if(outcome = 'kept', last_updated, new_stamp) AS last_updated, outcome
FROM (
    SELECT *, CASE WHEN current_stock IS NULL THEN 'inserted'
                   WHEN new_stamp > coalesce(last_updated, '-infinity') THEN 'updated' ELSE 'kept' END AS outcome
    FROM inventory FULL JOIN counts USING (product_id)
)
"""
