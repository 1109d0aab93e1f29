import pytest
from pyspark.sql import functions as F

from tidemark import specs
from tidemark.functions import parsing
from tidemark.plans.incremental import merge_into_snapshot, read_snapshot
from tidemark.plans.star import payments_per_order
from tidemark.sources.csv import read_delivery
from tidemark.sources.history import read_history


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_trailing_line_breaks_are_unparsable(spark, end):
    row = spark.createDataFrame([(f"4{end}", f"1.5{end}", f"2018-01-02 03:04:05{end}")], "i string, d string, t string")
    typed = row.select(parsing.parse_int(F.col("i")), parsing.parse_double(F.col("d")), parsing.parse_timestamp(F.col("t")))
    assert tuple(typed.first()) == (None, None, None)


def test_history_without_a_column_is_refused(spark, data_dir, tmp_path):
    spec = next(spec for spec in vars(specs).values() if isinstance(spec, specs.TableSpec))
    name = specs.raw_table_name(spec)
    whole = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    whole.drop(whole.columns[1]).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match=whole.columns[1]):
        read_history(spark, str(tmp_path), spec)


def test_quoted_line_breaks_stay_in_their_row(spark, tmp_path):
    for spec in specs.ALL_TABLES:
        last = len(spec.source_columns) - 1
        path = tmp_path / f"{spec.name}.csv"
        path.write_text(",".join(spec.source_columns) + "\n" + "x," * last + '"two\nlines"\n')
        assert [tuple(row)[last] for row in read_delivery(spark, str(path), spec).collect()] == ["two\nlines"]


def test_records_cut_between_tasks_are_put_together(spark, tmp_path):
    """Made-up rows whose quoted texts span many lines; small parts cut them everywhere."""
    rows = [(f"s{i}", "\n".join(f'{i}, "{j}"\r' for j in range(i % 7 * (40 if i == 90 else 1))) or None, None, f" {i} ") for i in range(200)]
    quoted = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    body = "".join(",".join(map(quoted, row)) + "\n" for row in rows)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        for name in ("a", "b"):
            (tmp_path / f"{name}.csv").write_bytes((",".join(specs.SELLERS.source_columns) + "\n" + body).encode())
        assert sorted(map(tuple, read_delivery(spark, str(tmp_path), specs.SELLERS).collect()), key=str) == sorted(rows * 2, key=str)
        (tmp_path / "returns.csv").write_bytes((",".join(specs.SELLERS.source_columns) + "\n" + body).replace("\r", "").replace("\n", "\r\n").encode())
        found = read_delivery(spark, f"{tmp_path}/returns.csv", specs.SELLERS).collect()
        assert sorted(map(tuple, found), key=str) == sorted(((a, b and b.replace("\r", ""), c, d) for a, b, c, d in rows), key=str)
        (tmp_path / "stray.csv").write_text(",".join(specs.SELLERS.source_columns) + "\n" + 'x,5" pipe,"two\nlines",SP\n' * 100)
        assert {tuple(row) for row in read_delivery(spark, f"{tmp_path}/stray.csv", specs.SELLERS).collect()} == {("x", '5" pipe', "two\nlines", "SP")}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)


def test_records_cut_between_blocks_of_lines_are_put_together(spark, tmp_path, monkeypatch):
    """Made-up rows; each part of the file is cut into blocks of four lines."""
    monkeypatch.setattr("tidemark.sources.csv._BLOCK_BITS", 2)
    rows = [(f"s{i}", "\n".join(map(str, range(i % 11))) or None, None, "SP") for i in range(300)]
    body = "".join(f'{a},"{b}",,{d}\n' if b else f"{a},,,{d}\n" for a, b, _, d in rows)
    (tmp_path / "rows.csv").write_text(",".join(specs.SELLERS.source_columns) + "\n" + body)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = read_delivery(spark, f"{tmp_path}/rows.csv", specs.SELLERS)
        assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)


def test_large_files_are_shared_out_unless_a_record_spans_lines(spark, tmp_path):
    columns = specs.SELLERS.source_columns
    rows = [(f"s{i}", "01000", ('say ""hi"", then go', "são paulo", "")[i % 3], "SP") for i in range(300)]
    text = "\n".join([",".join(columns), *(f'{a},{b},"{c}",{d}' if c else f"{a},{b},,{d}" for a, b, c, d in rows)]) + "\n"
    expected = {(a, b, c.replace('""', '"') or None, d) for a, b, c, d in rows}
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else these few rows are gathered in two tasks
    try:
        for name, more, found in [("plain", "", set()), ("spanning", 'x,1,"two\nlines",SP\n', {("x", "1", "two\nlines", "SP")})]:
            (tmp_path / name).write_text(text + more)
            read = read_delivery(spark, str(tmp_path / name), specs.SELLERS)
            assert {tuple(row) for row in read.collect()} == expected | found and read.count() == len(expected | found)
            assert read.rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)


@pytest.mark.parametrize("amount", ["1e30", "1e-13"])
def test_payment_totals_hold_any_amount(spark, amount):
    payments = spark.createDataFrame([("a", float(amount)), ("a", float(amount)), ("b", None)], "order_id string, payment_value double")
    totals = {row.order_id: row.payment_value for row in payments_per_order(payments).collect()}
    assert totals == {"a": 2 * float(amount), "b": None}


def test_corrected_batch_clears_its_rejects(spark, tmp_path):
    order = ["o", "c", "delivered", "not a time", None, None, None, None]
    lineage = "timestamp_ntz'2018-10-20 02:00:00' ingestion_timestamp, date'2018-10-20' ingestion_date, '20181020020000' batch_id, 'orders_dataset' source_file"
    snapshot, quarantine = f"{tmp_path}/orders", f"{tmp_path}/quarantine"
    for bought, rejected in [("not a time", 1), ("2018-01-02 03:04:05", 0)]:
        order[3] = bought
        batch = spark.createDataFrame([order], specs.ORDERS.text_schema).selectExpr("*", *lineage.split(", "))
        merge_into_snapshot(spark, batch, specs.ORDERS, snapshot, quarantine)
        assert spark.read.parquet(quarantine).count() == rejected
    assert read_snapshot(spark, snapshot, specs.ORDERS).count() == 1


def test_other_timestamp_layouts_and_booleans(spark):
    row = spark.createDataFrame([("31/12/2017 14:22", "31/02/2017 14:22", " Yes ", "0", "maybe\n")], "a string, b string, c string, d string, e string")
    slashed = parsing.timestamp_parser("dd/MM/yyyy HH:mm")
    typed = row.select(slashed(F.col("a")).cast("string"), slashed(F.col("b")), *(parsing.parse_boolean(F.col(c)) for c in "cde"))
    assert tuple(typed.first()) == ("2017-12-31 14:22:00", None, True, False, None)
