WITH j AS (
  SELECT s.country, s.city, f.revenue FROM star_facts f JOIN star_stores s USING (store_key)
), r AS (
  SELECT 'city' AS level, country, city, sum(revenue) AS location_revenue, count(*) AS transactions FROM j GROUP BY country, city
  UNION ALL
  SELECT 'country', country, NULL, sum(revenue), count(*) FROM j GROUP BY country
  UNION ALL
  SELECT 'total', NULL, NULL, sum(revenue), count(*) FROM j
), t AS (SELECT sum(revenue) AS total FROM j)
SELECT level, country, city, location_revenue, transactions,
       CASE WHEN t.total <> 0 THEN CAST(location_revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS revenue_share
FROM r, t
