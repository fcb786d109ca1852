"""Table schemas: columns, data types, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, field


def to_spark_type(declared_type: str) -> str:
    """Map a declared type to its Spark type. Varchar lengths are validated on load, not stored."""
    return "string" if declared_type.startswith("varchar") else declared_type


@dataclass(frozen=True)
class Table:
    """A table schema: columns in file order and the parent table of each foreign key."""

    name: str
    columns: dict[str, str]
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))

    @property
    def header(self) -> str:
        """The header row of the table's CSV files."""
        return ",".join(self.columns)

    @property
    def text_lengths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in code points."""
        return {
            name: int(data_type.removeprefix("varchar(").removesuffix(")"))
            for name, data_type in self.columns.items()
            if data_type.startswith("varchar")
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {to_spark_type(data_type)}"
            for name, data_type in self.columns.items()
        )


CATEGORIES = Table(
    "categories",
    {
        "category_id": "bigint",
        "category_code": "varchar(10)",
        "category_name": "varchar(100)",
        "category_name_raw": "varchar(100)",
    },
)

CHANNELS = Table(
    "marketing_channels",
    {
        "channel_id": "bigint",
        "channel_name": "varchar(100)",
        "channel_group": "varchar(50)",
    },
)

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "varchar(100)",
        "last_name": "varchar(100)",
        "email": "varchar(255)",
        "signup_date": "date",
        "city": "varchar(100)",
        "region": "varchar(100)",
        "country": "varchar(50)",
        "acquisition_channel_id": "bigint",
        "customer_type": "varchar(50)",
        "is_duplicate_seed": "tinyint",
    },
    {"acquisition_channel_id": "marketing_channels"},
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "sku": "varchar(50)",
        "product_name": "varchar(255)",
        "brand": "varchar(100)",
        "category_id": "bigint",
        "cost_gbp": "decimal(10,2)",
        "list_price_gbp": "decimal(10,2)",
        "is_active": "tinyint",
        "avg_rating_seed": "decimal(3,1)",
        "weight_kg": "decimal(8,2)",
        "launch_date": "date",
    },
    {"category_id": "categories"},
)

ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "order_status": "varchar(50)",
        "channel_id": "bigint",
        "ship_city": "varchar(100)",
        "ship_region": "varchar(100)",
        "total_units": "int",
        "subtotal_gbp": "decimal(12,2)",
        "discount_gbp": "decimal(12,2)",
        "shipping_fee_gbp": "decimal(10,2)",
        "order_total_gbp": "decimal(12,2)",
    },
    {"customer_id": "customers", "channel_id": "marketing_channels"},
)

ITEMS = Table(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price_gbp": "decimal(10,2)",
        "discount_gbp": "decimal(10,2)",
        "line_total_gbp": "decimal(12,2)",
    },
    {"order_id": "shop_orders", "product_id": "products"},
)

PAYMENTS = Table(
    "payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "timestamp_ntz",
        "payment_method": "varchar(50)",
        "payment_status": "varchar(50)",
        "amount_paid_gbp": "decimal(12,2)",
        "refund_amount_gbp": "decimal(12,2)",
    },
    {"order_id": "shop_orders"},
)

SHIPMENTS = Table(
    "shipments",
    {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "carrier": "varchar(50)",
        "shipped_date": "date",
        "delivered_date": "date",
        "delivery_service": "varchar(50)",
        "shipment_status": "varchar(50)",
    },
    {"order_id": "shop_orders"},
)

RETURNS = Table(
    "order_returns",
    {
        "return_id": "bigint",
        "order_id": "bigint",
        "order_item_id": "bigint",
        "return_date": "date",
        "return_reason": "varchar(100)",
        "refund_gbp": "decimal(12,2)",
        "return_status": "varchar(50)",
    },
    {"order_id": "shop_orders", "order_item_id": "order_items"},
)

REVIEWS = Table(
    "reviews",
    {
        "review_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_title": "varchar(255)",
        "review_text": "string",
        "review_date": "date",
    },
    {"order_id": "shop_orders", "product_id": "products", "customer_id": "customers"},
)

ORDER_UPDATES = Table(
    "order_updates",
    {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **ORDERS.columns,
    },
)

CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "target_table": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)

# The ten shop tables in dependency order, with parent tables first.
SHOP_TABLES = {
    table.name: table
    for table in (
        CATEGORIES,
        CHANNELS,
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        ITEMS,
        PAYMENTS,
        SHIPMENTS,
        RETURNS,
        REVIEWS,
    )
}

# The shop tables plus the two ingestion feeds.
TABLES = {**SHOP_TABLES, ORDER_UPDATES.name: ORDER_UPDATES, CSV_LINES.name: CSV_LINES}

# Table name aliases used in export files and hand-written SQL.
TABLE_ALIASES = {"orders": ORDERS.name, "returns": RETURNS.name}
