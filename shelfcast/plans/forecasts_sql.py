"""DuckDB reference queries for testing the imported model's scores, forecasts and attributions."""

from shelfcast.plans.feature_sets_sql import ENRICHED_SALES, SPLIT_ROWS
from shelfcast.plans.lookups_sql import DEMAND_TREND, SUPPLIER_LEADTIME
from shelfcast.schemas import FEATURES

FEATURE_LIST = ", ".join(FEATURES)

ENCODED_ROWS_TEMPLATE = f"""
SELECT *, [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS x FROM (
    SELECT *, list_position(['Cloudy', 'Rainy', 'Snowy', 'Sunny'], weather_condition) - 1 AS weather_encoded,
           list_position(['Clothing', 'Electronics', 'Furniture', 'Groceries', 'Toys'], category) - 1
               AS category_encoded
    FROM ({{rows}})
)
"""

HISTORY_ROWS = ENCODED_ROWS_TEMPLATE.format(
    rows=f"SELECT *, sale_id AS id FROM ({SPLIT_ROWS})"
)

UNENCODED_NEXT_DAY_ROWS = f"""
SELECT *, product_id AS id, (SELECT max(sale_date) + 1 FROM product_sales) AS forecast_date,
       (SELECT month(max(sale_date) + 1)::INT FROM product_sales) AS month,
       (SELECT weekofyear(max(sale_date) + 1)::INT FROM product_sales) AS week_of_year,
       recent[-7] AS lag_1_week, recent[1] AS lag_4_week,
       list_avg(recent) AS rolling_avg_4w, list_stddev_samp(recent) AS rolling_std_4w
FROM (
    SELECT product_id, category, list(qty_sold ORDER BY sale_date, sale_id)[-28:] AS recent,
           last(weather_condition ORDER BY sale_date, sale_id) AS weather_condition,
           last(is_holiday_promo ORDER BY sale_date, sale_id) AS is_holiday_promo,
           (last(price_at_sale ORDER BY sale_date, sale_id) FILTER (price_at_sale IS NOT NULL))::DOUBLE AS price
    FROM ({ENRICHED_SALES}) GROUP BY product_id, category HAVING count(*) >= 28
)
"""

NEXT_DAY_ROWS = ENCODED_ROWS_TEMPLATE.format(rows=UNENCODED_NEXT_DAY_ROWS)

NEXT_DAY_FEATURES = (
    f"SELECT product_id, forecast_date, {FEATURE_LIST} FROM ({NEXT_DAY_ROWS})"
)

# For each leaf and feature, compute the value range and cover fraction along the path to that leaf.
LEAVES = f"""
WITH RECURSIVE walk AS (
    SELECT tree_id, 0 AS place, repeat(['-inf'::DOUBLE], 10) AS low, repeat(['inf'::DOUBLE], 10) AS high,
           repeat([1::DOUBLE], 10) AS share
    FROM model_trees
    UNION ALL
    SELECT tree_id, child,
           list_transform(low, lambda v, i: if(i = feature AND is_right, greatest(v, node.threshold), v)),
           list_transform(high, lambda v, i: if(i = feature AND NOT is_right, least(v, node.threshold), v)),
           list_transform(share, lambda v, i: if(i = feature, v * nodes[child + 1].cover / node.cover, v))
    FROM (
        SELECT *, list_position({list(FEATURES)}, node.feature) AS feature,
               unnest([node.left_node, node.right_node]) AS child, unnest([false, true]) AS is_right
        FROM (SELECT *, nodes[place + 1] AS node FROM walk JOIN model_trees USING (tree_id))
        WHERE node.feature IS NOT NULL
    )
)
SELECT category, tree_id, place, nodes[place + 1].leaf_value AS leaf_value, low, high, share,
       list_sum(list_transform(share, lambda v, i: (v < 1)::INT << (i - 1)))::INT AS used
FROM walk JOIN model_trees USING (tree_id) WHERE nodes[place + 1].feature IS NULL
"""

# Bitmask of the features whose values fall outside a leaf's bounds.
MISSED_FEATURES = " + ".join(
    f"if(coalesce(x[{i}], '-inf') >= low[{i}] AND coalesce(x[{i}], '-inf') < high[{i}], 0, {1 << (i - 1)})"
    for i in range(1, len(FEATURES) + 1)
)

TREE_VALUES_TEMPLATE = f"""
SELECT id, tree_id, leaf_value FROM ({{rows}}) JOIN ({LEAVES}) USING (category) WHERE {MISSED_FEATURES} = 0
"""

PREDICTED_TEMPLATE = f"""
SELECT * FROM ({{rows}})
JOIN (SELECT id, sum(leaf_value) AS prediction FROM ({TREE_VALUES_TEMPLATE}) GROUP BY id) USING (id)
"""

SCORES = f"""
SELECT sale_id, product_id, category, sale_date, target, prediction, target - prediction AS residual
FROM ({PREDICTED_TEMPLATE.format(rows=HISTORY_ROWS)})
"""

LEAD_TIME_FORECAST = f"""
SELECT product_id, greatest(lead_time_days, 0) AS period_days, prediction AS daily_demand,
       daily_demand * period_days AS predicted_demand, residual_std,
       predicted_demand - residual_std AS confidence_low, predicted_demand + residual_std AS confidence_high, model_mape
FROM ({PREDICTED_TEMPLATE.format(rows=NEXT_DAY_ROWS)})
JOIN ({SUPPLIER_LEADTIME}) USING (product_id)
LEFT JOIN (
    SELECT category, stddev_samp(target - prediction) FILTER (split = 'train') AS residual_std,
           avg(abs(target - prediction) / abs(target)) FILTER (split = 'test' AND target <> 0) AS model_mape
    FROM ({PREDICTED_TEMPLATE.format(rows=HISTORY_ROWS)}) GROUP BY category
) USING (category)
"""

ERROR_BY_TREES = f"""
WITH test_rows AS (FROM ({HISTORY_ROWS}) WHERE split = 'test')
SELECT category, n_trees::INT AS n_trees, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss) / abs(target)) FILTER (target <> 0) AS mape
FROM (
    SELECT category, target, count(*) OVER so_far AS n_trees, target - sum(leaf_value) OVER so_far AS miss
    FROM test_rows JOIN ({TREE_VALUES_TEMPLATE.format(rows="FROM test_rows")}) USING (id)
    WINDOW so_far AS (PARTITION BY id ORDER BY tree_id)
) GROUP BY category, n_trees
"""

# Compute exact Shapley values per leaf by enumerating every subset of the features on its path.
CONTRIBUTIONS_TEMPLATE = f"""
WITH leaves AS MATERIALIZED ({LEAVES}), subsets AS MATERIALIZED (
    FROM (SELECT tree_id, place, used, unnest(range(1024))::INT AS subset FROM leaves) WHERE subset & used = subset
), worths AS (
    SELECT tree_id, place, used, missed, known, bit_count(used)::INT AS n, bit_count(known)::INT AS k,
           leaf_value * list_product(list_transform(share, lambda v, i: if((known >> (i - 1)) & 1 = 1, 1, v))) AS worth,
           worth * factorial(greatest(k - 1, 0)) * factorial(n - k) / factorial(n) AS if_member,
           -worth * factorial(k) * factorial(greatest(n - k - 1, 0)) / factorial(n) AS if_outside
    FROM leaves
    JOIN (SELECT tree_id, place, subset AS missed FROM subsets) USING (tree_id, place)
    JOIN (SELECT tree_id, place, subset AS known FROM subsets) USING (tree_id, place)
    WHERE known & missed = 0
), effects AS MATERIALIZED (
    SELECT tree_id, place, missed, sum(if(known = used, worth, 0)) AS prediction,
           sum(if(known = 0, worth, 0)) AS base_value,
           {", ".join(
               f"sum(if(used & {1 << i} = 0, 0, if(known & {1 << i} = 0, if_outside, if_member))) AS c_{name}"
               for i, name in enumerate(FEATURES)
           )}
    FROM worths GROUP BY ALL
)
SELECT id, sum(COLUMNS('^(prediction|base_value|c_.*)$'))
FROM (SELECT id, tree_id, place, {MISSED_FEATURES} AS missed FROM ({{rows}}) JOIN leaves USING (category))
LEFT JOIN effects USING (tree_id, place, missed)
GROUP BY id
"""

ATTRIBUTIONS = f"""
SELECT sale_id, product_id, contributions.* EXCLUDE (id)
FROM product_sales JOIN ({CONTRIBUTIONS_TEMPLATE.format(rows=HISTORY_ROWS)}) contributions ON id = sale_id
"""

TOP_FACTORS = f"""
SELECT id AS product_id,
       (row_number() OVER (PARTITION BY id ORDER BY round(abs(contribution), 9) DESC, feature))::INT AS rank_no,
       feature, contribution, if(contribution > 0, positive_text, negative_text) AS wording
FROM (
    UNPIVOT ({CONTRIBUTIONS_TEMPLATE.format(rows=NEXT_DAY_ROWS)})
    ON COLUMNS('^c_') INTO NAME column_name VALUE contribution
) JOIN factor_templates ON column_name = 'c_' || feature
WHERE abs(contribution) > 1e-9 AND wording IS NOT NULL
QUALIFY rank_no <= 3
"""

REASONS = f"SELECT product_id, list(wording ORDER BY rank_no) AS reasons FROM ({TOP_FACTORS}) GROUP BY product_id"

IMPORTANCE = f"""
SELECT *, (row_number() OVER (PARTITION BY scope, category ORDER BY round(importance, 9) DESC, feature))::INT AS rank_no
FROM (
    SELECT if(grouping(category) = 1, 'overall', 'category') AS scope, category, column_name[3:] AS feature,
           count(*) AS n_rows, if(avg(abs(contribution)) < 1e-9, 0, avg(abs(contribution))) AS importance
    FROM (UNPIVOT ({ATTRIBUTIONS}) ON COLUMNS('^c_') INTO NAME column_name VALUE contribution)
    JOIN products USING (product_id)
    GROUP BY column_name, ROLLUP (category)
)
"""

TREND_WITH_REASONS = f"""
SELECT product_id, growth_rate, ma7_latest, ['down', 'flat', 'up'][sign(growth_rate) + 2] AS direction,
       predicted_demand, confidence_low, confidence_high, coalesce(reasons, []) AS reasons
FROM ({DEMAND_TREND})
LEFT JOIN ({LEAD_TIME_FORECAST}) USING (product_id)
LEFT JOIN ({REASONS}) USING (product_id)
"""
