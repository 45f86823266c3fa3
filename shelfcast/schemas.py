"""Schemas for all tables, and constraints for the five stored tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class StoredTable:
    """A stored table definition. The first column is the primary key, and the key of `parent` is the foreign key.

    `defaults` are SQL expressions that are valid in both Spark and a relational database.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    parent: "StoredTable | None" = None
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]


PRODUCTS = StoredTable(
    "products",
    _columns(product_id=TEXT, product_name=TEXT, category=TEXT, unit_price=MONEY),
    required=("product_name",),
)
SALES = StoredTable(
    "product_sales",
    _columns(sale_id=BIGINT, product_id=TEXT, sale_date=DATE, qty_sold=BIGINT),
    required=("sale_date", "qty_sold"),
    parent=PRODUCTS,
)
INVENTORY = StoredTable(
    "inventory",
    _columns(product_id=TEXT, current_stock=BIGINT, last_updated=TIMESTAMP_NTZ),
    required=("current_stock",),
    parent=PRODUCTS,
    defaults={"last_updated": "CURRENT_TIMESTAMP"},
)
SUPPLIERS = StoredTable(
    "suppliers",
    _columns(
        supplier_id=BIGINT, product_id=TEXT, lead_time_days=INT, min_order_qty=INT
    ),
    required=("lead_time_days",),
    parent=PRODUCTS,
    defaults={"min_order_qty": "1"},
)
CONTEXT = StoredTable(
    "sales_context",
    _columns(
        sale_id=BIGINT,
        weather_condition=TEXT,
        is_holiday_promo=BOOLEAN,
        price_at_sale=MONEY,
        discount_pct=PERCENT,
        competitor_pricing=MONEY,
        seasonality=TEXT,
    ),
    required=("is_holiday_promo",),
    parent=SALES,
    defaults={"is_holiday_promo": "FALSE"},
)

# In dependency order: parent tables precede their children.
STORED_TABLES = (PRODUCTS, SALES, INVENTORY, SUPPLIERS, CONTEXT)

# Maximum length of each stored string column, in code points.
MAX_LENGTHS = {
    "product_id": 50,
    "product_name": 200,
    "category": 100,
    "weather_condition": 50,
    "seasonality": 20,
}

STORE_FEED = _columns(
    row_id=BIGINT,
    sale_date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    store_region=TEXT,
    inventory_level=INT,
    units_sold=INT,
    demand_forecast=MONEY,
    price=MONEY,
    discount=PERCENT,
    weather_condition=TEXT,
    holiday_promo=INT,
    competitor_pricing=MONEY,
    seasonality=TEXT,
    received_at=TIMESTAMP_NTZ,
)
TOOL_REQUESTS = _columns(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    tool_name=TEXT,
    product_id=TEXT,
    category=TEXT,
    n_months=INT,
)
TREE_NODES = ArrayType(
    _columns(
        feature=TEXT,
        threshold=DOUBLE,
        left_node=INT,
        right_node=INT,
        leaf_value=DOUBLE,
        cover=BIGINT,
    )
)

SCHEMAS = {
    **{table.name: table.schema for table in STORED_TABLES},
    "store_feed": STORE_FEED,
    "csv_lines": _columns(line_id=BIGINT, file_name=TEXT, line_text=TEXT),
    "tool_requests": TOOL_REQUESTS,
    "model_trees": _columns(tree_id=BIGINT, category=TEXT, nodes=TREE_NODES),
    "factor_templates": _columns(feature=TEXT, positive_text=TEXT, negative_text=TEXT),
}

# Demand model features, in the order the model expects them.
FEATURES = (
    "month",
    "week_of_year",
    "is_holiday_promo",
    "weather_encoded",
    "price",
    "lag_1_week",
    "lag_4_week",
    "rolling_avg_4w",
    "rolling_std_4w",
    "category_encoded",
)
