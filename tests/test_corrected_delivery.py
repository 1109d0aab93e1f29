"""A delivery that is sent again with other rows replaces the batch it corrects."""

import datetime as dt

from tidemark.plans.pipeline import finished_steps, refresh_layers, WarehouseStore, files_digest
from tidemark.sources.bronze import ingest_batch
from tidemark.sources.history import read_bronze
from tidemark.sources.store import new_run_folder
from tidemark.specs import SELLERS


def test_changed_files_are_ingested_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.plans.pipeline.layer_steps", lambda spark, store: [("layers", lambda: built.append(1))])
    store, built, run_time = WarehouseStore(new_run_folder(spark, "corrected")), [], dt.datetime(2018, 10, 20, 2)
    file = tmp_path / "sellers.csv"

    def refresh():
        deliveries = {SELLERS.dataset: str(file)}
        step = ("bronze:20181020020000", lambda: ingest_batch(spark, deliveries, run_time, store.bronze), files_digest(spark, deliveries.values()))
        refresh_layers(spark, store, [step])
        return sorted(row["seller_city"] for row in read_bronze(spark, store.bronze, SELLERS).collect())

    header = ",".join(SELLERS.source_columns)
    file.write_text(f"{header}\ns1,01001,recife,PE\n")
    assert refresh() == refresh() == ["recife"] and len(built) == 1
    file.write_text(f"{header}\ns1,01001,olinda,PE\ns2,01001,natal,RN\n")
    assert refresh() == ["natal", "olinda"] and len(built) == 2
    assert len(finished_steps(spark, store)) == 4
