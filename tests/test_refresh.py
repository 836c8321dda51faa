"""Refreshing the catalogue, and loads that go on after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from pantry.plans.loads import append_new_products, ingest_delta
from pantry.plans.refresh import refresh_catalogue
from pantry.session import work_path
from pantry.sources.catalog import  read_table

LOADED = dt.datetime(2026, 1, 1)


def _time(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _state(table):
    return {r.code: (r.product_name, r.created_at, r.updated_at, r.change) for r in table.collect()}


def test_loads_go_on_after_a_stop(spark, sf001):
    raw, lines, catalog = (read_table(spark, sf001, t) for t in ("food_dump", "delta_lines", "food_catalog"))
    loads = {"export": lambda *to: append_new_products(spark, raw, catalog, to[0], to[1]),
             "delta": lambda *to: ingest_delta(spark, lines, catalog, to[0], f"{to[0]}-bad", to[1])}
    for load in loads.values():
        base = work_path(spark, "stopped-load", unique=True)
        # a writer was killed after its first finished task
        catalog.limit(3).write.parquet(f"{base}/products/data-half/_temporary/0/task_1")
        whole = load(f"{base}/products", f"{base}/report").count()
        assert spark.read.parquet(f"{base}/report").first().inserted_rows == whole > 0
        # stopped between the append and the report
        load(f"{base}/products", f"{base}/other-report")
        assert spark.read.parquet(f"{base}/other-report").first().inserted_rows == whole
