-- BM25 (k1 1.2, b 0.75) of distinct query tokens over name, ingredients, categories, brands.
WITH d AS (SELECT code, list_concat(
      coalesce(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+'), []),
      coalesce(regexp_extract_all(lower(ingredients_text), '[\p{L}\p{N}]+'), []),
      coalesce(regexp_extract_all(lower(categories), '[\p{L}\p{N}]+'), []),
      coalesce(regexp_extract_all(lower(brands), '[\p{L}\p{N}]+'), [])) AS toks FROM food_catalog),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
tf AS (SELECT code, len(toks) AS dl, t AS term, count(*) AS tf FROM d, unnest(toks) AS u(t) GROUP BY code, dl, t),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
q AS (SELECT DISTINCT ON (query_id) query_id, k,
        list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS terms FROM search_log),
qt AS (SELECT query_id, k, t AS term FROM q, unnest(terms) AS u(t)),
s AS (SELECT qt.query_id, qt.k, tf.code,
        round(sum(ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                  / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / stats.avgdl))), 6) AS score
      FROM qt JOIN tf ON qt.term = tf.term JOIN df ON df.term = tf.term CROSS JOIN stats
      GROUP BY qt.query_id, qt.k, tf.code),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, code) AS rank FROM s)
SELECT query_id, rank::INT AS rank, code, score FROM ranked WHERE rank <= k
