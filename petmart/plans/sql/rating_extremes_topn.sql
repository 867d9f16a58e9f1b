WITH g AS (
  SELECT p.title AS product, p.category,
         CASE WHEN count(p.rating) > 0 THEN ((2 * sum(cast(p.rating * 10 AS BIGINT)) * 10 + count(p.rating)) // (2 * count(p.rating))) / 100.0 END AS avg_rating,
         sum(f.qty) AS total_units
  FROM star_facts f JOIN star_products p USING (product_key)
  GROUP BY p.title, p.category
), r AS (
  SELECT *, rank() OVER (ORDER BY avg_rating DESC) AS top_rank, rank() OVER (ORDER BY avg_rating ASC) AS bottom_rank
  FROM g WHERE avg_rating IS NOT NULL
)
SELECT 'top' AS "end", CAST(top_rank AS INTEGER) AS rank, product, category, avg_rating, total_units FROM r WHERE top_rank <= 5
UNION ALL
SELECT 'bottom', CAST(bottom_rank AS INTEGER), product, category, avg_rating, total_units FROM r WHERE bottom_rank <= 5
