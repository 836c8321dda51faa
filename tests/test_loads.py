"""Loads append, quarantine, report and can be run again; readers reject what they can't read."""

from __future__ import annotations

import pytest

from pantry.plans.loads import append_new_products, ingest_delta
from pantry.session import WIDE_PLAN_CONF, work_path
from pantry.sources.catalog import PRESETS, read_products, read_table, select_columns
from pantry.streaming.delta_ingest import CURRENT_COLUMNS, current_table


def _adds_up(report):
    assert report.total_rows == (report.errors + report.dropped_rows + report.inserted_rows
                                 + report.skipped_rows)


def test_export_load_is_complete_and_repeatable(spark, sf001):
    base = work_path(spark, "load-test", unique=True)
    raw, catalog = (read_table(spark, sf001, t) for t in ("food_dump", "food_catalog"))
    inserted = []
    for _ in range(2):
        table = append_new_products(spark, raw, catalog, f"{base}/products", f"{base}/report")
        report = spark.read.parquet(f"{base}/report").first()
        _adds_up(report)
        inserted.append(report.inserted_rows)
        assert table.count() == table.select("code").distinct().count() == inserted[0]
    assert inserted[0] > 0 and inserted[1] == 0
    assert table.join(catalog, "code").isEmpty()
    assert all(spark.conf.get(k) != v for k, v in WIDE_PLAN_CONF.items())


def test_delta_load_quarantines_and_is_repeatable(spark, sf001):
    base = work_path(spark, "delta-test", unique=True)
    lines, catalog = (read_table(spark, sf001, t) for t in ("delta_lines", "food_catalog"))
    inserted = []
    for _ in range(2):
        table = ingest_delta(spark, lines, catalog, f"{base}/products", f"{base}/bad", f"{base}/report")
        report = spark.read.parquet(f"{base}/report").first()
        _adds_up(report)
        inserted.append(report.inserted_rows)
    assert inserted[0] == table.count() > 0 and inserted[1] == 0
    assert report.errors == spark.read.parquet(f"{base}/bad").count() > 0


def test_stream_without_files_has_an_empty_table(spark):
    table = current_table(spark, work_path(spark, "no-log", unique=True))
    assert table.select(*CURRENT_COLUMNS).isEmpty()


def test_columns_and_formats(spark, sf001):
    catalog = read_table(spark, sf001, "food_catalog")
    assert select_columns(catalog).columns == PRESETS["basic"]
    assert select_columns(catalog, ["brands", "absent", "code"]).columns == ["brands", "code"]
    path = f"{sf001}/food_catalog.parquet"
    assert read_products(spark, path).count() == catalog.count()
    with pytest.raises(FileNotFoundError):
        read_products(spark, f"{sf001}/absent.csv")
    with pytest.raises(ValueError):
        read_products(spark, path, "xls")
