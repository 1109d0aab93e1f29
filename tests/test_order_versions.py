"""Order history, quarantine replay and erasure, on made-up deliveries of a few orders."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.parsing import first_parsed, parse_timestamp, timestamp_parser
from tidemark.plans.erasure import erase_buyers
from tidemark.plans.history import order_history
from tidemark.plans.pipeline import WarehouseStore, refresh_from_history, store_silver_table, stored_star
from tidemark.plans.replay import replay_quarantine
from tidemark.plans.silver import clean_table
from tidemark.plans.warehouse import Warehouse, build_mart
from tidemark.sources.history import read_bronze
from tidemark.sources.store import new_run_folder
from tidemark.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS

WEEKS = [dt.datetime(2018, 10, day, 2) for day in (6, 13, 20, 27)]


def deliveries(spark, rows):
    """Order rows from ``(week, order, status, purchase text)``; the other times are missing."""
    made = [
        (order, "c" + (order or ""), status, bought, None, None, None, None, WEEKS[week], WEEKS[week].date(), f"{WEEKS[week]:%Y%m%d%H%M%S}", "orders_dataset")
        for week, order, status, bought in rows
    ]
    return spark.createDataFrame(made, ORDERS.raw_schema)


def test_a_returning_state_is_a_new_version(spark):
    at = "2018-10-01 10:00:00"
    rows = [(0, "a", "created", at), (1, "a", "created", at), (2, "a", "shipped", at), (3, "a", "created", at)]
    rows += [(0, "b", None, at), (1, "b", "created", "soon"), (2, "b", None, at), (2, "b", "created", at), (3, None, "created", at)]
    found = order_history(deliveries(spark, rows)).orderBy("order_id", "valid_from").collect()
    assert [(row["order_id"], row["order_status"], row["valid_from"], row["valid_to"], row["is_current"]) for row in found] == [
        ("a", "created", WEEKS[0], WEEKS[2], False),
        ("a", "shipped", WEEKS[2], WEEKS[3], False),
        ("a", "created", WEEKS[3], None, True),
        ("b", None, WEEKS[0], WEEKS[2], False),
        ("b", "created", WEEKS[2], None, True),
    ]


def test_replay_recovers_rows_once_and_older_ones_never_win(spark):
    rows = [(0, "a", "created", "01/10/2018 10:00"), (1, "a", "shipped", "2018-10-01 10:00:00"), (1, "b", "created", "2018-10-01 10:00:00")]
    rows += [(2, "b", "shipped", "01/10/2018 10:00"), (2, "c", "created", "31/02/2018 10:00"), (3, "d", "created", "01/10/2018 10:00")]
    store = WarehouseStore(new_run_folder(spark, "replay-test"))
    store_silver_table(clean_table(deliveries(spark, rows), ORDERS), store)
    parsers = dict.fromkeys(ORDERS.typed, first_parsed(parse_timestamp, timestamp_parser("dd/MM/yyyy HH:mm")))
    for recovered in (True, False):
        found = replay_quarantine(spark, store, ORDERS, parsers).orderBy("order_id").collect()
        assert [(row["order_id"], row["order_status"], row["recovered"]) for row in found] == [
            ("a", "shipped", False), ("b", "shipped", recovered), ("d", "created", recovered),
        ]
        left = spark.read.parquet(store.quarantine("orders")).collect()
        assert [(row["order_id"], row["stage"], row["reasons"]) for row in left] == [("c", "cast", ["order_purchase_timestamp:unparsable"])]


def test_erased_persons_leave_every_layer(spark, data_dir):
    store = refresh_from_history(spark, f"{data_dir}/sf0.001", new_run_folder(spark, "erase-test"))
    first_batch = read_bronze(spark, store.bronze, CUSTOMERS).agg(F.min("batch_id")).first()[0]
    customers = read_bronze(spark, store.bronze, CUSTOMERS)
    # Everyone in the first batch, which is left without customers, and a person nobody knows.
    persons = [row[0] for row in customers.where(F.col("batch_id") == first_batch).select("customer_unique_id").distinct().collect()]
    listed = spark.createDataFrame([(name,) for name in [*persons, "nobody"]], "person string")
    before = {spec.name: read_bronze(spark, store.bronze, spec).count() for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)}
    report = {row["table_name"]: (row["rows_erased"], row["rows_left"]) for row in erase_buyers(spark, store, listed).collect()}
    assert {name: sum(counts) for name, counts in report.items()} == before
    assert all(erased > 0 for erased, _ in report.values())
    left = read_bronze(spark, store.bronze, CUSTOMERS)
    assert left.where(F.col("customer_unique_id").isin(persons)).count() == left.where(F.col("batch_id") == first_batch).count() == 0
    star = stored_star(spark, store)
    for table in (star.dim_customer, star.fact_orders, star.fact_order_items, spark.read.parquet(store.mart("mart_customer_metrics"))):
        assert table.where(F.col("customer_unique_id").isin(persons)).count() == 0
    anew = build_mart(Warehouse(lambda spec: read_bronze(spark, store.bronze, spec)).star, "mart_sales_daily").select("day", "total_orders")
    assert sorted(anew.collect()) == sorted(spark.read.parquet(store.mart("mart_sales_daily")).select("day", "total_orders").collect())
    assert all(row["rows_erased"] == 0 for row in erase_buyers(spark, store, listed).collect())
