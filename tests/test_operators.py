"""Row operators, latest-per-key and cleaning rules on made-up rows."""

import datetime as dt



from tidemark.operators.dedup import latest_per_key
from tidemark.operators.quality import (
    delivered_after_purchase,
    fill_category,
    normalize_place,
    with_missing_delivery_flag,
)
from tidemark.plans.silver import clean_table
from tidemark.specs import ORDERS

T = dt.datetime


def test_normalize_place_is_case_only_and_idempotent(spark):
    df = spark.createDataFrame([("SÃO PAULO ", "sp"), ("Çanda  x", None), (None, "rj")], "city string, state string")
    once = normalize_place(df, "city", "state")
    assert [tuple(r) for r in once.collect()] == [("são paulo ", "SP"), ("çanda  x", None), (None, "RJ")]
    assert [tuple(r) for r in normalize_place(once, "city", "state").collect()] == [tuple(r) for r in once.collect()]


def test_fill_category_keeps_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" toys",)], "product_category_name string")
    assert [r[0] for r in fill_category(df).collect()] == ["unknown", "", " toys"]


def _orders(spark, rows):
    schema = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_chronology(spark):
    p = T(2018, 1, 1, 10)
    rows = [
        ("same", "c", "delivered", p, None, None, p, None),
        ("none", "c", "shipped", p, None, None, None, None),
        ("no_purchase", "c", "delivered", None, None, None, p, None),
        ("before", "c", "delivered", p, None, None, T(2018, 1, 1, 9), None),
    ]
    kept = {r.order_id for r in delivered_after_purchase(_orders(spark, rows)).collect()}
    assert kept == {"same", "none"}


def test_missing_delivery_flag_is_three_valued(spark):
    p = T(2018, 1, 1)
    rows = [
        ("a", "c", "delivered", p, None, None, None, None),
        ("b", "c", "Delivered", p, None, None, None, None),
        ("c", "c", None, p, None, None, None, None),
        ("d", "c", None, p, None, None, p, None),
        ("e", "c", "delivered", p, None, None, p, None),
    ]
    flagged = with_missing_delivery_flag(_orders(spark, rows))
    assert flagged.columns.index("is_delivery_date_missing") == flagged.columns.index("order_estimated_delivery_date") + 1
    got = {r.order_id: r.is_delivery_date_missing for r in flagged.collect()}
    assert got == {"a": True, "b": False, "c": None, "d": False, "e": False}


def _history(spark, rows):
    schema = "k string, v string, w int, ingestion_timestamp timestamp_ntz, ingestion_date date, batch_id string"
    return spark.createDataFrame(rows, schema)


def test_latest_per_key_batches_ties_and_null_keys(spark):
    d1, d2 = dt.date(2018, 1, 1), dt.date(2018, 1, 8)
    rows = [
        ("a", "old", 1, T(2018, 1, 1), d1, "20180101000000"),
        ("a", "new", 1, T(2018, 1, 8), d2, "20180108000000"),
        ("b", "z", 1, T(2018, 1, 8), d2, "20180108000000"),
        ("b", "y", 2, T(2018, 1, 8), d2, "20180108000000"),
        ("b", None, 0, T(2018, 1, 8), d2, "20180108000000"),
        (None, "n1", 1, T(2018, 1, 1), d1, "20180101000000"),
        (None, "n2", 1, T(2018, 1, 1), d1, "20180101000000"),
        ("c", "copy", 1, T(2018, 1, 1), d1, "20180101000000"),
        ("c", "copy", 1, T(2018, 1, 1), d1, "20180101000000"),
    ]
    for partitions in (1, 3, 7):
        df = _history(spark, rows).repartition(partitions)
        got = {r.k: r.v for r in latest_per_key(df, ["k"], ["v", "w"]).collect()}
        assert got == {"a": "new", "b": "y", None: "n1", "c": "copy"}


def test_older_valid_row_beats_newer_invalid_row(spark):
    lineage = "ingestion_timestamp timestamp_ntz, ingestion_date date, batch_id string, source_file string"
    cols = ", ".join(f"{c} string" for c in ORDERS.source_columns)
    rows = [
        ("o1", "c1", "shipped", "2018-01-01 10:00:00", None, None, None, None,
         T(2018, 1, 1), dt.date(2018, 1, 1), "20180101000000", "orders_dataset"),
        ("o1", None, "delivered", "2018-01-01 10:00:00", None, None, "2018-01-03 10:00:00", None,
         T(2018, 1, 8), dt.date(2018, 1, 8), "20180108000000", "orders_dataset"),
        ("o2", "c2", "shipped", "2018-01-01 10:00:00", None, None, None, None,
         T(2018, 1, 1), dt.date(2018, 1, 1), "20180101000000", "orders_dataset"),
        ("o2", "c2", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-03 10:00:00", None,
         T(2018, 1, 8), dt.date(2018, 1, 8), "20180108000000", "orders_dataset"),
    ]
    bronze = spark.createDataFrame(rows, f"{cols}, {lineage}")
    silver = {r.order_id: r.order_status for r in clean_table(bronze, ORDERS).table.collect()}
    assert silver == {"o1": "shipped", "o2": "delivered"}


def test_audit_accounts_for_every_row(spark, data_dir):
    from tidemark import jobs

    for row in jobs.silver_audit(spark, f"{data_dir}/odd").collect():
        assert row.rows_read == row.rows_corrupt + row.rows_invalid + row.rows_superseded + row.rows_kept
        assert min(row.rows_corrupt, row.rows_invalid, row.rows_superseded, row.rows_kept) >= 0


def test_star_conformance_matches_brute_force(spark, data_dir):
    from tidemark import jobs
    from tidemark.plans.integrity import NULLABLE_STAR_COLUMNS, UINT16_STAR_COLUMNS
    from tidemark.plans.warehouse import Warehouse

    source = f"{data_dir}/odd"
    report = {(r.table_name, r.column_name, r.rule_name): r.violations
              for r in jobs.star_conformance(spark, source).collect()}
    star = Warehouse.from_history_files(spark, source).star
    expected = {}
    for name, df in star.tables().items():
        rows = df.collect()
        for column in df.columns:
            if (name, column) not in NULLABLE_STAR_COLUMNS:
                expected[(name, column, "not_null")] = sum(1 for r in rows if r[column] is None)
            if (name, column) in UINT16_STAR_COLUMNS:
                expected[(name, column, "uint16")] = sum(
                    1 for r in rows if r[column] is not None and not 0 <= r[column] <= 65535
                )
    assert report == expected


def test_geolocation_keeps_every_point_weight(spark):
    from tidemark.specs import GEOLOCATION

    lineage = (T(2018, 1, 1), dt.date(2018, 1, 1), "20180101000000", "geolocation_dataset")
    rows = [
        ("01001", "-10.0", "-40.0", "São Paulo", "sp", *lineage),
        ("01001", "-10.0", "-40.0", "são paulo", "SP", *lineage),
        ("01001", "-13.0", "-40.0", "SÃO PAULO", "sp", *lineage),
        ("01001", "95", "-40.0", "são paulo", "sp", *lineage),
        ("01001", "n/a", "-40.0", "são paulo", "sp", *lineage),
    ]
    cols = ", ".join(f"{c} string" for c in GEOLOCATION.source_columns)
    lin = "ingestion_timestamp timestamp_ntz, ingestion_date date, batch_id string, source_file string"
    bronze = spark.createDataFrame(rows, f"{cols}, {lin}")
    out = clean_table(bronze, GEOLOCATION).table.collect()
    assert len(out) == 1
    assert out[0].geolocation_lat == -11.0 and out[0].geolocation_city == "são paulo"


def test_silver_snapshot_replaces_instead_of_accumulating(spark, data_dir):
    from tidemark.plans.pipeline import WarehouseStore, store_silver
    from tidemark.plans.warehouse import Warehouse
    from tidemark.sources.store import new_run_folder

    source = f"{data_dir}/sf0.001"
    store = WarehouseStore(new_run_folder(spark, "twice"))
    first = {r.table_name: r.rows_kept for r in store_silver(spark, Warehouse.from_history_files(spark, source), store).collect()}
    store_silver(spark, Warehouse.from_history_files(spark, source), store)
    stored = {name: spark.read.parquet(store.silver(name)).count() for name in first}
    assert stored == first
