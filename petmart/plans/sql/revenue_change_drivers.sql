WITH sold AS (
  SELECT p.category, f.product_key, year(f.sale_date) AS yr,
         coalesce(sum(f.revenue), 0) AS revenue, coalesce(sum(f.qty), 0) AS qty
  FROM star_facts f JOIN star_products p ON p.product_key = f.product_key
  WHERE f.sale_date IS NOT NULL GROUP BY ALL
), years AS (
  SELECT DISTINCT a.yr FROM sold a JOIN (SELECT DISTINCT yr FROM sold) b ON b.yr = a.yr - 1
), compared AS (
  SELECT coalesce(n.category, b.category) AS category, coalesce(n.yr, b.yr + 1) AS yr,
         coalesce(n.revenue, 0) AS r1, coalesce(n.qty, 0) AS q1, coalesce(b.revenue, 0) AS r0, coalesce(b.qty, 0) AS q0
  FROM sold n FULL JOIN sold b
    ON b.product_key = n.product_key AND b.category IS NOT DISTINCT FROM n.category AND b.yr = n.yr - 1
)
SELECT category, yr, sum(r1) AS revenue, sum(r0) AS previous_revenue,
       round(coalesce(sum(CAST(q1 - q0 AS DOUBLE) * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS volume_effect,
       round(coalesce(sum(r1 - CAST(q1 AS DOUBLE) * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS price_effect,
       round(coalesce(sum(CAST(r1 - r0 AS DOUBLE)) FILTER (NOT (q0 > 0 AND q1 > 0)), 0), 2) AS assortment_effect
FROM compared JOIN years USING (yr)
GROUP BY category, yr
