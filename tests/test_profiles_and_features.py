"""Column profiles, imputed nutrients, scaled features and grade-aware lists against pandas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pantry.operators import vectors as VC
from pantry.operators.reports import quality_profile
from pantry.plans import jobs
from pantry.plans.features import FEATURE_SCALE_COLUMNS, feature_table
from pantry.session import work_path
from pantry.sources.export import standardize_records


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    return spark.read.parquet(f"{sf001}/food_catalog.parquet").cache()


def test_quality_profile_counts_nulls_and_values(catalog):
    table = catalog.toPandas()
    found = {r.column_name: r for r in quality_profile(catalog).collect()}
    assert set(found) == set(table.columns)
    for name, row in found.items():
        values = [tuple(v) if isinstance(v, (list, np.ndarray)) else v
                  for v in table[name] if v is not None and v == v] \
            if table[name].dtype != object else [
                tuple(v) if isinstance(v, (list, np.ndarray)) else v
                for v in table[name] if v is not None]
        nulls = len(table) - len(values)
        assert (row.null_count, row.non_null_count) == (nulls, len(values)), name
        assert row.distinct_count == len(set(values)) + (nulls > 0), name
        assert row.null_pct == pytest.approx(100 * nulls / len(table))
        assert row.fill_rate == pytest.approx(100 - row.null_pct)


def test_missing_nutrients_get_a_median(catalog):
    before = catalog.toPandas().set_index("code").sort_index()
    after = VC.impute_median(catalog).toPandas().set_index("code").sort_index()
    assert len(before) == len(after)
    for name in after.columns:
        known = before[name].dropna()
        assert (after.loc[before[name].notna(), name] == known).all()
        filled = after.loc[before[name].isna(), name].unique()
        assert len(filled) <= 1
        for value in filled:
            assert value in set(known)
            low, high = (known < value).mean(), (known <= value).mean()
            assert low <= 0.51 and high >= 0.49


def test_feature_table_holds_each_product_once_with_z_scores(catalog):
    table = feature_table(catalog).toPandas()
    assert len(table) and table["code"].is_unique
    for name in FEATURE_SCALE_COLUMNS:
        values = table[name].astype(float).fillna(0.0)
        assert np.allclose(table[f"z_{name}"], (values - values.mean()) / values.std(ddof=1))


def test_preprocessing_uses_the_saved_model_again(spark, sf001):
    model = work_path(spark, "saved-model", unique=True)
    first = jobs.preprocess_products(spark, sf001, model)
    fitted = {r.term: r.idf for r in spark.read.parquet(f"{model}/vocabulary").collect()}
    written = spark.read.format("binaryFile").load(f"{model}/vocabulary").agg(F.max("modificationTime")).first()[0]
    assert first.count() == jobs.preprocess_products(spark, sf001, model).count() > 0
    assert spark.read.format("binaryFile").load(f"{model}/vocabulary").agg(
        F.max("modificationTime")).first()[0] == written and fitted
