"""Small synthetic edge-case tables with nulls, ties, duplicates, unusual strings and skew towards one product."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.operators.csv_parsing import HEADER_NAMES
from shelfcast.schemas import FEATURES, SCHEMAS

LAST_DAY = date(2020, 5, 30)

# The last two IDs sort differently by code point than by UTF-16 code unit.
PRODUCT_IDS = [
    "hot",
    "Hot",
    "hot ",
    "",
    "x" * 51,
    *[f"P{n}" for n in range(14)],
    "\uff5e",
    "\U0001f9f8" * 50,
]
CATEGORIES = [
    "Groceries",
    "Groceries",
    "Toys",
    "Toys",
    "Clothing",
    "toys",
    "",
    "unknown",
    "Décor",
    None,
]
WEATHER = [
    "Sunny",
    "Sunny",
    "Rainy",
    "Cloudy",
    "Snowy",
    "sunny",
    "",
    "unknown",
    'Wet, "cold"',
    None,
]
TOOLS = [
    "current_stock",
    "sales_history",
    "supplier_leadtime",
    "demand_trend",
    "seasonality_profile",
    "risk_ranking",
]

# Deliberately corrupt CSV fields.
BAD_FIELDS = [
    "NA",
    "#N/A N/A",
    " 1",
    "+1",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "-0",
    "007",
    "2147483648",
    "-2147483648",
    "1000",
    "\u0661",
    "2020-02-30",
    "2020-5-1",
    "0000-01-01",
    "2020-05-01 ",
    "100000000",
    "na",
]


def write_table(path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write(folder, **tables: list[dict]) -> str:
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Generate a tree that often splits on a feature twice in one path, with thresholds that feature values can equal."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {"leaf_value": rng.randrange(-400, 900) / 64, "cover": rng.randint(1, 40)}
        )
        if remaining_depth and rng.random() < 0.8:
            feature = rng.choice([*FEATURES, "lag_1_week", "price"])
            threshold = rng.randint(
                1, 3 if feature.endswith(("encoded", "promo")) else 12
            )
            threshold += 0.003 if feature.startswith("rolling") else 0
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            cover = nodes[left]["cover"] + nodes[right]["cover"]
            nodes[node_index] = dict(
                feature=feature,
                threshold=threshold,
                left_node=left,
                right_node=right,
                cover=cover,
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def _value_or_null(rng: random.Random, value, keep_probability: float = 0.93):
    return value if rng.random() < keep_probability else None


def _random_money(rng: random.Random):
    return _value_or_null(rng, Decimal(rng.randint(-150, 1300)) / 100)


def _generate_sales(rng: random.Random) -> list[dict]:
    row_counts = {"hot": 700, "P0": 1, "P1": 6, "P2": 27, "P3": 29, "P4": 0}
    constant_quantities = {"P5": 0, "P6": 4, "P7": -3}
    sales = [
        {
            "product_id": product_id,
            "sale_date": LAST_DAY
            - timedelta(rng.choice([3, *map(rng.randrange, (40, 130, 460))])),
            "qty_sold": constant_quantities.get(product_id, rng.randint(-2, 20)),
        }
        for product_id in [*PRODUCT_IDS, "unlisted", None]
        for _ in range(row_counts.get(product_id, rng.randint(35, 110)))
    ]
    sale_ids = rng.sample(range(-50, 9000), len(sales))
    return [{"sale_id": sale_id, **sale} for sale_id, sale in zip(sale_ids, sales)]


def _generate_feed(rng: random.Random) -> list[dict]:
    def generate_record(row_id: int) -> dict:
        product_id = rng.choice(
            ["hot"] * 10 + PRODUCT_IDS[1:] + ["new", "nameless", "y" * 51, None]
        )
        day = LAST_DAY + timedelta(rng.choice([30, *range(-10, 31)]))
        return {
            "row_id": row_id,
            "sale_date": _value_or_null(rng, day),
            "store_id": rng.choice(["S1", "S2", "S3", "s1", "", None]),
            "product_id": product_id,
            "category": (
                None
                if product_id == "nameless"
                else rng.choice([*CATEGORIES, "c" * 101])
            ),
            "inventory_level": _value_or_null(rng, rng.randint(-5, 60)),
            "units_sold": (
                0 if product_id == "P5" else _value_or_null(rng, rng.randint(-2, 12))
            ),
            "demand_forecast": _random_money(rng),
            "price": None if product_id == "P8" else _random_money(rng),
            "discount": _random_money(rng),
            "weather_condition": rng.choice(WEATHER),
            "holiday_promo": rng.choice([0, 0, 0, 1, -1, None]),
            "competitor_pricing": _random_money(rng),
            "seasonality": rng.choice(
                ["Summer"] * 5 + ["Spring"] * 5 + ["", None, "s" * 21]
            ),
            "received_at": datetime(day.year, day.month, day.day, 23)
            + timedelta(rng.choice([0, 1, 1, 2, 40])),
        }

    return [generate_record(row_id) for row_id in rng.sample(range(9000), 2500)]


def _generate_csv_lines(rng: random.Random, feed: list[dict]) -> list[dict]:
    def format_line(fields: list[str], quote_all: bool) -> str:
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"')
                else text
            )
            for text in fields
        )

    lines, line_ids = [], count(-5, 9001)
    for index, file_name in enumerate(
        ["a.csv.1", "a.csv", "_b +%41.csv", "c/é.csv", ""]
    ):
        columns = rng.sample(list(HEADER_NAMES), len(HEADER_NAMES) - (index == 3)) + [
            "store_region",
            "price",
        ]
        header = format_line(
            [HEADER_NAMES.get(name, "Region") for name in columns], quote_all=index == 2
        )
        texts = ["\ufeff" * (index in (1, 2)) + header]
        for record in feed[index::12]:
            fields = [
                "" if record.get(name) is None else str(record[name])
                for name in columns
            ]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
            text = format_line(fields, quote_all=index == 2)
            texts.append(
                rng.choice(
                    [text] * 25
                    + ["", " ", header, text + ",", text[: rng.randrange(len(text))]]
                )
            )
        lines += [
            {"line_id": next(line_ids), "file_name": file_name, "line_text": text}
            for text in texts
        ]
    lines.append(
        {"line_id": next(line_ids), "file_name": "only header.csv", "line_text": "Date"}
    )
    return rng.sample(lines, len(lines))


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    feed = _generate_feed(rng)
    # The first timestamp falls in a daylight saving time gap in America/New_York.
    timestamps = [
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 5, 1, 0, 0, 0, 120000),
        datetime(2030, 1, 1),
        None,
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2020, 6, 1)
            + timedelta(minutes=rng.randrange(9000)),
            "tool_name": rng.choice(TOOLS * 3 + ["Current_Stock", "drop_table", None]),
            "product_id": rng.choice([*PRODUCT_IDS, "unlisted", "nowhere", None]),
            "category": rng.choice([*CATEGORIES, "nowhere"]),
            "n_months": rng.choice(
                [None, None, -(2**31), -1, 0, 1, 2, 3, 5, 15, 2**31 - 1]
            ),
        }
        for request_id in range(500)
    ]
    return {
        "store_feed": feed,
        "csv_lines": _generate_csv_lines(rng, feed),
        "products": [
            {
                "product_id": product_id,
                "product_name": f"Pack of {index}" if index else "n" * 201,
                "category": CATEGORIES[index % len(CATEGORIES)],
                "unit_price": _value_or_null(rng, _random_money(rng), 0.7),
            }
            for index, product_id in enumerate(PRODUCT_IDS)
        ],
        "product_sales": sales,
        "sales_context": [
            {
                "sale_id": sale["sale_id"] + (0 if rng.random() < 0.97 else 10_000),
                "weather_condition": rng.choice(
                    WEATHER + ["Hail"] * (sale["sale_date"] > LAST_DAY - timedelta(7))
                ),
                "is_holiday_promo": rng.random() < 0.3,
                "price_at_sale": (
                    None if sale["product_id"] == "P8" else _random_money(rng)
                ),
                "seasonality": rng.choice(["Summer"] * 9 + ["s" * 21]),
            }
            for sale in sales
        ],
        "inventory": [
            {
                "product_id": product_id,
                "current_stock": rng.choice([-4, 0, 30, 80, 120, 400, 5000]),
                "last_updated": timestamps[index % len(timestamps)],
            }
            for index, product_id in enumerate([*PRODUCT_IDS, "unlisted"])
            if product_id != "P9"
        ],
        "suppliers": [
            {
                "supplier_id": supplier_id,
                "product_id": rng.choice(
                    ["hot"] * 8 + PRODUCT_IDS[2:] + ["unlisted", None]
                ),
                "lead_time_days": rng.choice([-2, 0, 3, 7, 10, 21, 75]),
                "min_order_qty": rng.choice([None, 0, 5, 50]),
            }
            for supplier_id in rng.sample(range(500), 70)
        ],
        "tool_requests": requests + rng.choices(requests, k=60) + requests[:1] * 200,
        "model_trees": [
            {"tree_id": tree_id, "category": category, "nodes": random_tree(rng, depth)}
            for tree_id, (category, depth) in zip(
                rng.sample(range(99), 99),
                [
                    (name, depth)
                    for name in ("Groceries", "Toys", "")
                    for depth in (0, 2, 5, 5)
                ],
            )
        ],
        "factor_templates": [
            {
                "feature": name,
                "positive_text": _value_or_null(rng, f"More {name}", 0.7),
                "negative_text": f"Less {name}",
            }
            for name in [*FEATURES[1:8], "colour"]
        ],
    }
