WITH t AS (
  SELECT p.title AS product, CASE WHEN count(p.rating) > 0 THEN sign(sum(p.rating)) * ((2 * abs(sum(cast(p.rating * 10 AS BIGINT))) * 10 + count(p.rating) * 1) // (2 * count(p.rating) * 1)) / 100.0 END AS avg_rating, sum(f.qty) AS units_sold
  FROM star_facts f JOIN star_products p USING (product_key)
  GROUP BY p.title
), c AS (
  SELECT CASE WHEN count(*) < 2 OR var_pop(avg_rating) = 0 OR var_pop(units_sold) = 0 THEN 0.0
              ELSE round(covar_pop(avg_rating, units_sold) / (stddev_pop(avg_rating) * stddev_pop(units_sold)), 4)
         END AS pearson_r
  FROM t WHERE avg_rating IS NOT NULL AND units_sold IS NOT NULL
)
SELECT t.product, t.avg_rating, t.units_sold, coalesce(c.pearson_r, 0.0) AS pearson_r FROM t, c
