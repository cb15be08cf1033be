"""Declared schemas of the raw, staging and mart tables, with keys and length limits."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None  # characters, for strings with a declared limit


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


RAW_CUSTOMERS = TableSpec("raw", "customers", (
    Column("customer_id", STRING, 50),
    Column("customer_unique_id", STRING, 50),
    Column("customer_zip_code_prefix", INT),
    Column("customer_city", STRING, 100),
    Column("customer_state", STRING, 10),
), key=("customer_id",))

RAW_ORDERS = TableSpec("raw", "orders", (
    Column("order_id", STRING, 50),
    Column("customer_id", STRING, 50),
    Column("order_status", STRING, 30),
    Column("order_purchase_timestamp", STRING, 30),
    Column("order_approved_at", STRING, 30),
    Column("order_delivered_carrier_date", STRING, 30),
    Column("order_delivered_customer_date", STRING, 30),
    Column("order_estimated_delivery_date", STRING, 30),
), key=("order_id",))

RAW_PAYMENTS = TableSpec("raw", "payments", (
    Column("order_id", STRING, 50),
    Column("payment_sequential", INT),
    Column("payment_type", STRING, 30),
    Column("payment_installments", INT),
    Column("payment_value", MONEY),
))

STAGING_CUSTOMERS = TableSpec("staging", "customers", (
    Column("customer_id", STRING),
    Column("customer_unique_id", STRING),
    Column("customer_city", STRING),
    Column("customer_state", STRING),
), key=("customer_id",))

STAGING_ORDERS = TableSpec("staging", "orders", (
    Column("order_id", STRING),
    Column("customer_id", STRING),
    Column("order_status", STRING),
    Column("order_purchase_timestamp", T.TimestampNTZType()),
), key=("order_id",))

STAGING_PAYMENTS = TableSpec("staging", "payments", (
    Column("order_id", STRING),
    Column("payment_type", STRING),
    Column("payment_value", MONEY),
))

MART_DAILY_REVENUE = TableSpec("marts", "daily_revenue", (
    Column("order_date", T.DateType()),
    Column("daily_revenue", MONEY_SUM),
), key=("order_date",))

MART_CUSTOMER_RETENTION = TableSpec("marts", "customer_retention", (
    Column("cohort_month", T.DateType()),
    Column("customer_unique_id", STRING),
    Column("days_since_prev_order", INT),
    Column("order_id", STRING),
    Column("order_seq_num", T.LongType()),
    Column("prev_purchase_date", T.DateType()),
    Column("purchase_date", T.DateType()),
), key=("order_id",))

RAW_TABLES = (RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS)
STAGING_TABLES = (STAGING_CUSTOMERS, STAGING_ORDERS, STAGING_PAYMENTS)
MART_TABLES = (MART_DAILY_REVENUE, MART_CUSTOMER_RETENTION)

# The delivered source file behind each raw table, as named in a data folder.
SOURCE_NAMES = {
    "customers": "buyer_accounts",
    "orders": "purchase_orders",
    "payments": "order_payments",
}
