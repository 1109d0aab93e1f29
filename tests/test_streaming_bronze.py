"""Files that land while a stream watches reach the same bronze table as batches do."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tidemark.sources.bronze import ingest_batch
from tidemark.sources.history import read_bronze
from tidemark.specs import SELLERS
from tidemark.streaming.bronze import start_bronze_stream


def _land(folder, name, header, *rows):
    """One made-up delivery file."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([header, *rows]) + "\n")


def test_stream_and_batches_share_a_table(spark, tmp_path):
    landing, bronze = tmp_path / "landing", f"{tmp_path}/bronze"
    sellers = landing / SELLERS.dataset
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"

    def drain():
        start_bronze_stream(spark, str(landing), bronze, f"{tmp_path}/checkpoints", SELLERS, True).awaitTermination()
        return {(row.seller_id, row.seller_city, row.batch_id) for row in read_bronze(spark, bronze, SELLERS).collect()}

    _land(sellers / "20181020020000", "a.csv", "seller_city,seller_id,seller_state,seller_zip_code_prefix", '"two\nlines",s1,SP,01000')
    first = {("s1", "two\nlines", "20181020020000")}
    assert drain() == first

    _land(tmp_path / "apart", "b.csv", header, "s2,01000,santos,SP")
    ingest_batch(spark, {SELLERS.dataset: f"{tmp_path}/apart"}, dt.datetime(2018, 10, 27, 2), bronze)
    _land(sellers / "20181103020000", "c.csv", header, "s3,01000,,SP")
    third = first | {("s2", "santos", "20181027020000"), ("s3", None, "20181103020000")}
    assert drain() == third

    _land(sellers / "20181103020000", "d.csv", header, "s4,01000,bauru,SP")  # a batch's second file comes later
    assert drain() == third | {("s4", "bauru", "20181103020000")}
    assert read_bronze(spark, bronze, SELLERS).count() == 4

    _land(sellers / "20181103020000", "e.csv", "seller_city,seller_id,seller_state,seller_zip_code_prefix", "bauru,s5,SP,01000")
    with pytest.raises(StreamingQueryException):  # two headers in one delivery
        drain()
