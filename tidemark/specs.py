"""Declarative contracts of the eight marketplace tables.

One :class:`TableSpec` per source table says which text columns are typed and how,
which rows are invalid, which key identifies the current row and which columns the
cleaned (silver) table keeps.  The cleaning code in :mod:`tidemark.plans.silver` is
generic and driven entirely by these specs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four lineage columns every bronze row carries, in storage order.
LINEAGE_COLUMNS = ("ingestion_timestamp", "ingestion_date", "batch_id", "source_file")

LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

INT = "int"
DOUBLE = "double"
TIMESTAMP = "timestamp"


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    ``passes`` builds a predicate over the typed row; a null result counts as a
    failure, so a rule on a missing amount rejects the row.
    """

    column: str
    check: str
    passes: Callable[[], Column]

    @property
    def reason(self) -> str:
        return f"{self.column}:{self.check}"


@dataclass(frozen=True)
class TableSpec:
    """Contract of one source table and of its cleaned (silver) form."""

    name: str
    dataset: str
    source_columns: tuple[str, ...]
    typed: dict[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    key: tuple[str, ...] = ()
    output_columns: tuple[str, ...] = ()

    @property
    def bronze_name(self) -> str:
        """Name of the bronze and silver table: the dataset name without '_dataset'."""
        return self.dataset.removesuffix("_dataset")

    @property
    def raw_schema(self) -> T.StructType:
        """All-text schema of a delivery followed by the lineage columns."""
        fields = [T.StructField(c, T.StringType()) for c in self.source_columns]
        return T.StructType(fields + list(LINEAGE_SCHEMA.fields))

    @property
    def text_schema(self) -> T.StructType:
        """All-text schema of a delivery file, without lineage."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.source_columns])


def _not_null(name: str) -> Rule:
    return Rule(name, "null", lambda: F.col(name).isNotNull())


def _bounds(name: str, predicate: Callable[[Column], Column]) -> Rule:
    return Rule(name, "bounds", lambda: predicate(F.col(name)))


def _delivered_after_purchase() -> Column:
    delivered = F.col("order_delivered_customer_date")
    purchased = F.col("order_purchase_timestamp")
    return delivered.isNull() | F.coalesce(delivered >= purchased, F.lit(False))


ORDERS = TableSpec(
    name="orders",
    dataset="orders_dataset",
    source_columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    typed={
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    rules=(
        _not_null("order_id"),
        _not_null("customer_id"),
        Rule("order_delivered_customer_date", "chronology", _delivered_after_purchase),
    ),
    key=("order_id",),
    output_columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "is_delivery_date_missing",
        "ingestion_timestamp",
    ),
)

CUSTOMERS = TableSpec(
    name="customers",
    dataset="customers_dataset",
    source_columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    key=("customer_id",),
    output_columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "ingestion_timestamp",
    ),
)

SELLERS = TableSpec(
    name="sellers",
    dataset="sellers_dataset",
    source_columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    key=("seller_id",),
    output_columns=(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "ingestion_timestamp",
    ),
)

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

PRODUCTS = TableSpec(
    name="products",
    dataset="products_dataset",
    source_columns=("product_id", "product_category_name", *PRODUCT_MEASURES),
    typed={c: INT for c in PRODUCT_MEASURES},
    key=("product_id",),
    output_columns=("product_id", "product_category_name", *PRODUCT_MEASURES, "ingestion_timestamp"),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    dataset="order_items_dataset",
    source_columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    typed={
        "order_item_id": INT,
        "shipping_limit_date": TIMESTAMP,
        "price": DOUBLE,
        "freight_value": DOUBLE,
    },
    rules=(
        _not_null("order_id"),
        _not_null("product_id"),
        _bounds("price", lambda c: c > 0),
        _bounds("freight_value", lambda c: c >= 0),
    ),
    key=("order_id", "order_item_id"),
    output_columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "ingestion_timestamp",
    ),
)

PAYMENTS = TableSpec(
    name="payments",
    dataset="order_payments_dataset",
    source_columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    typed={"payment_sequential": INT, "payment_installments": INT, "payment_value": DOUBLE},
    rules=(
        _bounds("payment_value", lambda c: c > 0),
        _bounds("payment_installments", lambda c: c >= 1),
    ),
    key=("order_id", "payment_sequential"),
    output_columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "ingestion_timestamp",
    ),
)

REVIEWS = TableSpec(
    name="reviews",
    dataset="order_reviews_dataset",
    source_columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    typed={
        "review_score": INT,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    rules=(_not_null("order_id"), _not_null("review_score")),
    key=("review_id", "order_id"),
    output_columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        "ingestion_timestamp",
    ),
)

GEOLOCATION = TableSpec(
    name="geolocation",
    dataset="geolocation_dataset",
    source_columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    typed={"geolocation_lat": DOUBLE, "geolocation_lng": DOUBLE},
    rules=(
        _bounds("geolocation_lat", lambda c: c.between(-90, 90)),
        _bounds("geolocation_lng", lambda c: c.between(-180, 180)),
    ),
    key=("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"),
    output_columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
)

# Every table, in the order the warehouse cleans them.
ALL_TABLES = (ORDERS, CUSTOMERS, ORDER_ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS, GEOLOCATION)
TABLES_BY_NAME = {spec.name: spec for spec in ALL_TABLES}


def raw_table_name(spec: TableSpec) -> str:
    """File name (without extension) of a table's raw delivery history: raw_<name>."""
    return f"raw_{spec.name}"
