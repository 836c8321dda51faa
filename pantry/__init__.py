"""pantry: food-product catalogue analytics on Spark DataFrames.

The library cleans product catalogues, derives ingredient, allergen, nutrition and
sustainability features, fits TF-IDF and scaling state as small tables, ranks products
for searches and recipes, finds similar and healthier alternatives, and reports on
catalogue quality.  Every operator takes DataFrames and returns a DataFrame built from
native Spark expressions, so a whole table of requests is answered in one job.

Sub-packages:

* ``functions`` - column expressions (text cleaning, grades, nutrition scores).
* ``sources``   - readers and writers (catalogue, raw export, delta files).
* ``operators`` - table-in, table-out operators (filters, search, recommenders,
  vectors, baskets, reports).
* ``plans``     - multi-step jobs (feature table, preprocessing, incremental loads) and
  the table-level entry points ``job(spark, root)``.
* ``streaming`` - Structured Streaming forms of the search answers and delta loads.
"""

__version__ = "0.1.0"
