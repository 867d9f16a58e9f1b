WITH sold AS (
  SELECT seller_key, count(*) AS orders, sum(qty) AS units, sum(revenue) AS revenue,
         count(DISTINCT customer_key) AS customers
  FROM star_facts GROUP BY seller_key
), sellers AS (
  SELECT s.seller_key, fname, lname, country, coalesce(orders, 0) AS orders, units, revenue,
         coalesce(customers, 0) AS customers
  FROM star_sellers s LEFT JOIN sold USING (seller_key)
)
SELECT seller_key, fname, lname, country, orders, units, revenue,
       CASE WHEN revenue IS NOT NULL THEN
         sign(revenue) * ((2 * abs(cast(revenue * 100 AS BIGINT)) + orders) // (2 * orders)) / 100.0
       END AS avg_check,
       customers,
       CASE WHEN revenue IS NOT NULL THEN rank() OVER (ORDER BY revenue DESC NULLS LAST) END AS revenue_rank,
       cast(revenue AS DOUBLE) / nullif(cast(sum(revenue) OVER (PARTITION BY country) AS DOUBLE), 0) AS country_share
FROM sellers
