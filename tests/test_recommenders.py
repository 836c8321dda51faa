"""Item-to-item recommenders against brute force over the whole sf0.01 catalogue."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import CountVectorizer, IDF
from pantry.operators import vectors as VC


@pytest.fixture(scope="module")
def tables(spark, sf001):
    cat = spark.read.parquet(f"{sf001}/food_catalog.parquet").cache()
    anchors = spark.read.parquet(f"{sf001}/anchor_requests.parquet").cache()
    return cat, anchors


def _matched(cat_pd, anchors_pd):
    return anchors_pd[anchors_pd["code"].isin(set(cat_pd["code"]))]


def test_tfidf_matches_mllib(spark, tables):
    cat, _ = tables
    ours = VC.tfidf(cat).toPandas()
    docs = VC.tokenize(cat).select("code", "tokens")
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=5000, minDF=5).fit(docs)
    idf = IDF(inputCol="tf", outputCol="w").fit(cv.transform(docs))
    vocab = cv.vocabulary
    rows = []
    for r in idf.transform(cv.transform(docs)).select("code", "w").collect():
        for i, v in zip(r["w"].indices, r["w"].values):
            rows.append((r["code"], vocab[i], float(v)))
    theirs = pd.DataFrame(rows, columns=["code", "term", "weight"])
    merged = ours.merge(theirs, on=["code", "term"], how="outer", suffixes=("", "_ml"))
    assert merged["weight"].notna().all() and merged["weight_ml"].notna().all()
    assert np.allclose(merged["weight"], merged["weight_ml"])
