"""Quarantine: rejected rows of one table, as delivered, with stage and reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rejects: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a table's rejected rows.

    ``overwrite`` (the default) replaces the quarantine on every run, also when
    there is nothing to reject, so rejects of an earlier run never linger;
    ``append`` keeps earlier rejects.
    """
    rejects.write.mode(mode).parquet(path)
