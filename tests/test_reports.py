"""Reports about result lists."""

from __future__ import annotations

from pantry.operators.reports import list_diversity


def test_result_lists_are_computed_once(spark):
    catalog = spark.createDataFrame([("1", "tea", "x", "a"), ("2", "", None, "b")],
                                    "code string, main_category string, brands string, nutriscore_grade string")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    lists = spark.createDataFrame([(7, "1"), (7, "2"), (8, "1")], "recipe_id long, code string")
    lists = lists.mapInArrow(counted, lists.schema)
    rows = {r["recipe_id"]: r.asDict() for r in list_diversity(lists, catalog, "recipe_id").collect()}
    assert seen.value == 3
    assert rows[7] == {"recipe_id": 7, "size": 2, "categories": 1, "brands": 1, "grades": 2,
                       "diversity": 0.5, "mean_diversity": 0.75}
    assert rows[8]["diversity"] == 1.0
