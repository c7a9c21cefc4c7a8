"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten sales columns of a delivered export, in their canonical order.
SALES_COLUMNS = [
    "order_id",
    "date",
    "customer_id",
    "product_category",
    "product_name",
    "quantity",
    "unit_price",
    "revenue",
    "region",
    "salesperson",
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("salesperson", T.StringType()),
    ]
)

# Loaded order lines: the sales columns framed by the load's own line id and time.
ORDER_LINE_COLUMNS = ["line_id", *SALES_COLUMNS, "ingested_at"]

ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + list(SALES_SCHEMA.fields)
    + [T.StructField("ingested_at", T.TimestampType())]
)

CLEAN_COLUMNS = [*ORDER_LINE_COLUMNS, "month", "year_month"]

# The ten reporting tables, in the order they are built and stored.
REPORT_TABLES = [
    "orders_clean",
    "clv",
    "df_cohort",
    "retention",
    "retention_rate",
    "product_performance",
    "category_performance",
    "regional_breakdown",
    "monthly_revenue",
    "salesperson_perf",
]


def require_columns(df, columns, what="input"):
    """Fail early, with the missing names, when a table lacks required columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
    return df
