"""Runnable jobs: each takes a session and the folder holding the delivery histories.

``source_dir`` holds one flat history file per table, ``raw_<table>.parquet``, with
every row of every delivery batch and its lineage.  Every job returns a lazy
``DataFrame`` over the whole input; nothing is collected.  The jobs at the end
store tables (see :mod:`tidemark.plans.pipeline`) and return them read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import first_parsed, parse_int_truncating, timestamp_parser
from tidemark.operators.dedup import latest_per_key as keep_latest
from tidemark.operators.quality import (
    apply_rules,
    cast_columns,
    classify,
    delivered_after_purchase,
    rejected_rows,
    fill_category as fill_missing_category,
    normalize_place as normalize_place_names,
    require_columns as require_non_null,
    spec_parsers,
    with_missing_delivery_flag,
)
from tidemark.plans import baskets, history, integrity, late_risk, marts, places, reports, reviews
from tidemark.plans.incremental import DAILY_SALES_TABLES, apply_batch, merge_into_snapshot, read_daily_sales, read_snapshot
from tidemark.plans import star as star_tables
from tidemark.plans.pipeline import (
    WarehouseStore,
    refresh_from_history,
    store_audit,
    store_mart,
    store_marts,
    store_silver,
    store_silver_table,
    store_star,
    store_star_table,
    stored_star,
    stored_table_counts,
    table_counts,
)
from tidemark.plans.replay import replay_quarantine
from tidemark.plans.star import STAR_KEYS, STAR_LOAD_ORDER
from tidemark.plans.warehouse import MART_KEYS, MART_NAMES, Warehouse
from tidemark.sources.history import read_history
from tidemark.sources.layout import read_by_month, read_month, write_by_month
from tidemark.sources.quarantine import write_quarantine
from tidemark.sources.store import new_run_folder, read_table
from tidemark.specs import (
    ALL_TABLES,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_MEASURES,
    PRODUCTS,
    TABLES_BY_NAME,
)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_history_files(spark, source_dir)


# ---------------------------------------------------------------- row operators


def _typed_with_quarantine(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    """Typed clean rows of a table; its corrupt rows are stored in a quarantine first."""
    clean, corrupt = cast_columns(read_history(spark, source_dir, spec), spec_parsers(spec))
    write_quarantine(corrupt, WarehouseStore(new_run_folder(spark, f"cast-{spec.name}")).quarantine(spec.name))
    return clean


def cast_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the seven integer measures typed; rows with unparsable text are quarantined."""
    return _typed_with_quarantine(spark, source_dir, PRODUCTS)


def cast_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the five times parsed as ``yyyy-MM-dd HH:mm:ss``; unparsable rows are quarantined."""
    return _typed_with_quarantine(spark, source_dir, ORDERS)


def cast_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with integer, decimal and timestamp columns typed together; corrupt rows are quarantined."""
    return _typed_with_quarantine(spark, source_dir, ORDER_ITEMS)


def cast_custom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products typed with a caller-supplied parser that truncates fractional integers."""
    parsers = {c: parse_int_truncating for c in PRODUCT_MEASURES}
    clean, _ = cast_columns(read_history(spark, source_dir, PRODUCTS), parsers)
    return clean


def normalize_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with lower-case city and upper-case state."""
    return normalize_place_names(read_history(spark, source_dir, CUSTOMERS), "customer_city", "customer_state")


def require_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows that have both an order id and a product id; the others are quarantined (stage rule)."""
    items = read_history(spark, source_dir, ORDER_ITEMS)
    required = [rule for rule in ORDER_ITEMS.rules if rule.check == "null"]
    dropped = rejected_rows(classify(items, {}, required))
    write_quarantine(dropped, WarehouseStore(new_run_folder(spark, "required")).quarantine(ORDER_ITEMS.name))
    return require_non_null(items, [rule.column for rule in required])


def amount_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payments with a positive value and at least one installment."""
    clean, _ = cast_columns(read_history(spark, source_dir, PAYMENTS), spec_parsers(PAYMENTS))
    return apply_rules(clean, PAYMENTS.rules)


def coordinate_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed measured points whose coordinates are on the globe."""
    clean, _ = cast_columns(read_history(spark, source_dir, GEOLOCATION), spec_parsers(GEOLOCATION))
    return apply_rules(clean, GEOLOCATION.rules)


def delivery_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders not delivered before they were purchased."""
    return delivered_after_purchase(cast_timestamp(spark, source_dir))


def missing_delivery_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders with ``is_delivery_date_missing``; no row is dropped."""
    return with_missing_delivery_flag(cast_timestamp(spark, source_dir))


def fill_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row, a missing category replaced by 'unknown'."""
    return fill_missing_category(read_history(spark, source_dir, PRODUCTS))


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customer row per customer_id across all delivery batches."""
    return keep_latest(read_history(spark, source_dir, CUSTOMERS), ["customer_id"])


# ---------------------------------------------------------------- silver
# Each silver job replaces its snapshot and quarantine in a run folder, records the
# audit counts of that write, and returns the snapshot read back.


def _stored_silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store = WarehouseStore(new_run_folder(spark, f"silver-{name}"))
    row = store_silver_table(_warehouse(spark, source_dir).cleaned(TABLES_BY_NAME[name]), store)
    store_audit(spark, [row], store)
    return read_table(spark, store.silver(name))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "orders")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "customers")


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "sellers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "products")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "order_items")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "payments")


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "reviews")


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_silver(spark, source_dir, "geolocation")


def silver_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, corrupt, invalid, superseded or merged, and kept, per silver table.

    The counts are taken from the stored tables and quarantines.
    """
    store = WarehouseStore(new_run_folder(spark, "silver"))
    return store_silver(spark, _warehouse(spark, source_dir), store)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing each parse and rule check, per table and column."""
    return integrity.data_quality_report(_warehouse(spark, source_dir).all_cleaned())


def referential_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken and missing references between the silver tables."""
    w = _warehouse(spark, source_dir)
    return integrity.referential_orphans(
        orders=w.silver("orders"),
        customers=w.silver("customers"),
        items=w.silver("order_items"),
        payments=w.silver("payments"),
        reviews=w.silver("reviews"),
        products=w.silver("products"),
        sellers=w.silver("sellers"),
    )


# ---------------------------------------------------------------- star
# Star table jobs replace their table in a run folder (sorted by key; facts by
# purchase month) and return it read back.


def _stored_star_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store = WarehouseStore(new_run_folder(spark, name))
    return store_star_table(spark, _warehouse(spark, source_dir).star, name, store)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "dim_product")


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "dim_seller")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "dim_location")


def dim_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "dim_delivery")


def dim_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "dim_reviews")


def payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_tables.payments_per_order(_warehouse(spark, source_dir).silver("payments"))


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return star_tables.orders_enriched(w.silver("orders"), w.silver("customers"))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "fact_order_items")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_star_table(spark, source_dir, "fact_orders")


def star_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the warehouse schema's non-null and 16-bit rules per star column."""
    return integrity.star_conformance(_warehouse(spark, source_dir).star)


# ---------------------------------------------------------------- marts
# Mart jobs recompute the mart over the whole star, replace its table (sorted by
# key) in a run folder and return it read back.


def _stored_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store = WarehouseStore(new_run_folder(spark, name))
    stored = store_mart(spark, _warehouse(spark, source_dir).star, name, store)
    return stored.orderBy(*MART_KEYS[name]) if name == "mart_cohort" else stored


def mart_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "mart_sales_daily")


def mart_seller_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "mart_seller_metrics")


def mart_product_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "mart_product_metrics")


def mart_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "mart_customer_metrics")


def mart_city_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "mart_city_metrics")


def mart_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "mart_cohort")


def single_seller_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _warehouse(spark, source_dir).star
    return marts.single_seller_reviews(star.dim_reviews, star.fact_order_items)


def single_product_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _warehouse(spark, source_dir).star
    return marts.single_product_reviews(star.dim_reviews, star.fact_order_items)


def order_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_baskets(_warehouse(spark, source_dir).star.fact_order_items)


def cohort_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.cohort_assignment(_warehouse(spark, source_dir).star.fact_orders)


# ---------------------------------------------------------------- reports


def report_category_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _warehouse(spark, source_dir).star
    return reports.category_cancellations(star.fact_order_items, star.dim_product)


def report_state_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _warehouse(spark, source_dir).star
    return reports.state_delivery(star.fact_orders, star.dim_delivery)


def report_monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_orders(_warehouse(spark, source_dir).star.fact_orders)


def city_metrics_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _warehouse(spark, source_dir).star
    return reports.city_metrics_approx(star.fact_orders, star.dim_delivery)


def daily_buyers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_buyers_approx(_warehouse(spark, source_dir).star.fact_orders)


def delivery_days_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _warehouse(spark, source_dir).star
    return reports.delivery_days_quantiles_approx(star.fact_orders, star.dim_delivery)


def classified_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Every history row of one table with its typed values, ``stage`` and ``reasons``."""
    spec = TABLES_BY_NAME[table]
    return classify(read_history(spark, source_dir, spec), spec_parsers(spec), spec.rules)



# ---------------------------------------------------------------- stored tables
# These jobs store tables in a fresh run folder under the shared checkpoint root
# and return what they stored, read back.

MONTH_SLICE = 201805


def quarantine_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected item rows, as delivered, with stage and reasons, stored and read back."""
    store = WarehouseStore(new_run_folder(spark, "quarantine"))
    rejects = _warehouse(spark, source_dir).cleaned(ORDER_ITEMS).rejects
    write_quarantine(rejects, store.quarantine(ORDER_ITEMS.name))
    return read_table(spark, store.quarantine(ORDER_ITEMS.name))


def star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload all eight star tables from silver, dimensions first; row counts read back."""
    store = WarehouseStore(new_run_folder(spark, "star"))
    store_star(_warehouse(spark, source_dir).star, store)
    return table_counts(spark, {name: store.star(name) for name in STAR_LOAD_ORDER})


def mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the six marts over the stored star and store them; row counts read back."""
    store = WarehouseStore(new_run_folder(spark, "marts"))
    store_star(_warehouse(spark, source_dir).star, store)
    store_marts(stored_star(spark, store), store)
    return table_counts(spark, {name: store.mart(name) for name in MART_NAMES})


def fact_month_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact stored by purchase month, sorted by order id, read back."""
    store = WarehouseStore(new_run_folder(spark, "layout"))
    star = _warehouse(spark, source_dir).star
    write_by_month(star.fact_order_items, store.star("fact_order_items"), STAR_KEYS["fact_order_items"])
    write_by_month(star.fact_orders, store.star("fact_orders"), STAR_KEYS["fact_orders"])
    return read_by_month(spark, store.star("fact_orders"))


def fact_month_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item fact rows of May 2018, read from that month's partition of the stored fact."""
    store = WarehouseStore(new_run_folder(spark, "slice"))
    star = _warehouse(spark, source_dir).star
    write_by_month(star.fact_order_items, store.star("fact_order_items"), STAR_KEYS["fact_order_items"])
    return read_month(spark, store.star("fact_order_items"), MONTH_SLICE)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end refresh: bronze, silver with quarantine and audit, star, marts; stored counts."""
    store = refresh_from_history(spark, source_dir, new_run_folder(spark, "warehouse"))
    return stored_table_counts(spark, store)


# ---------------------------------------------------------------- incremental


def _batch_ids(history: DataFrame) -> list[str]:
    """Batch ids of a history in batch order (one value per delivery; a short list)."""
    return sorted(row.batch_id for row in history.select("batch_id").distinct().collect())


def incremental_silver_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders maintained batch by batch with upserts by key, after the last batch."""
    root = new_run_folder(spark, "merge")
    history = read_history(spark, source_dir, ORDERS)
    for batch_id in _batch_ids(history):
        batch = history.filter(F.col("batch_id") == batch_id)
        merge_into_snapshot(spark, batch, ORDERS, root, f"{root}/quarantine/orders")
    return read_snapshot(spark, root, ORDERS)


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales kept current batch by batch, recomputing only the days each batch touched."""
    root = new_run_folder(spark, "incremental")
    histories = {spec.name: read_history(spark, source_dir, spec) for spec in DAILY_SALES_TABLES}
    all_batches = histories["orders"].select("batch_id")
    for name in ("customers", "order_items", "payments", "reviews"):
        all_batches = all_batches.unionByName(histories[name].select("batch_id"))
    for batch_id in _batch_ids(all_batches):
        apply_batch(
            spark,
            root,
            {name: history.filter(F.col("batch_id") == batch_id) for name, history in histories.items()},
        )
    return read_daily_sales(spark, root)


def silver_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace every silver snapshot (with quarantine and audit); row counts of the stored tables."""
    store = WarehouseStore(new_run_folder(spark, "snapshots"))
    store_silver(spark, _warehouse(spark, source_dir), store)
    return table_counts(spark, {spec.name: store.silver(spec.name) for spec in ALL_TABLES})


def seller_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered items, late items, late rate and mean days after the estimate."""
    star = _warehouse(spark, source_dir).star
    return reports.seller_late_delivery(star.fact_order_items, star.dim_delivery)


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month and payment type: paid amount, orders and share of the month's amount."""
    warehouse = _warehouse(spark, source_dir)
    return reports.payment_type_mix(warehouse.silver("payments"), warehouse.star.fact_orders)


def buyer_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item sold: kilometres between buyer and seller, and the seller's mean distance."""
    warehouse = _warehouse(spark, source_dir)
    people_and_places = (warehouse.silver(name) for name in ("orders", "customers", "sellers", "geolocation"))
    return reports.buyer_seller_distance(warehouse.star.fact_order_items, *people_and_places)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every order, with the time span in which it was current."""
    return history.order_history(read_history(spark, source_dir, ORDERS))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than chance."""
    return baskets.bought_together(stored_fact_items(spark, source_dir))


def stored_fact_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item fact, stored first because several steps read it."""
    return _stored_star_table(spark, source_dir, "fact_order_items")


def canonical_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every city spelling of buyers and sellers with the place's most used one."""
    warehouse = _warehouse(spark, source_dir)
    return places.canonical_places(warehouse.silver("customers"), warehouse.silver("sellers"))


def review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every word of the reviews, in how many of them it stands, and their mean score."""
    return reviews.review_words(_warehouse(spark, source_dir).silver("reviews"))


#: Orders placed from here on are scored; earlier ones are learned from.
RISK_SINCE = dt.datetime(2018, 7, 1)


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each order since July 2018 is to arrive late, learned from all earlier ones."""
    warehouse = _warehouse(spark, source_dir)
    star = warehouse.star
    orders = star_tables.orders_enriched(warehouse.silver("orders"), warehouse.silver("customers"))
    features = late_risk.purchase_features(orders, star.fact_order_items, warehouse.silver("sellers"))
    path = f"{new_run_folder(spark, 'late-risk')}/features"
    features.write.parquet(path)
    return late_risk.late_delivery_risk(read_table(spark, path), star.dim_delivery, RISK_SINCE)


#: Layouts of order times that later exports are known to use, besides the standard one.
KNOWN_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "dd/MM/yyyy HH:mm")


def quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders after their quarantine was replayed with all known time layouts."""
    store = WarehouseStore(new_run_folder(spark, "replay"))
    store_silver_table(_warehouse(spark, source_dir).cleaned(ORDERS), store)
    return replay_quarantine(spark, store, ORDERS, dict.fromkeys(ORDERS.typed, first_parsed(*map(timestamp_parser, KNOWN_LAYOUTS))))
