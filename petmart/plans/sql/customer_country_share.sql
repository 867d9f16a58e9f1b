WITH j AS (
  SELECT c.country, c.customer_nk, f.revenue FROM star_facts f JOIN star_customers c USING (customer_key)
), t AS (SELECT count(DISTINCT customer_nk) AS cust, sum(revenue) AS rev FROM j)
SELECT country, count(DISTINCT customer_nk) AS unique_customers, sum(revenue) AS country_revenue,
       CASE WHEN any_value(t.cust) <> 0 THEN CAST(count(DISTINCT customer_nk) AS DOUBLE) / any_value(t.cust) END AS customer_share,
       CASE WHEN any_value(t.rev) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / CAST(any_value(t.rev) AS DOUBLE) END AS revenue_share
FROM j, t GROUP BY country
