WITH j AS (
  SELECT s.country, f.revenue FROM star_facts f JOIN star_suppliers s USING (supplier_key)
), t AS (SELECT sum(revenue) AS rev, count(*) AS n FROM j)
SELECT country AS supplier_country, sum(revenue) AS total_revenue, count(*) AS num_orders,
       CASE WHEN any_value(t.rev) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / CAST(any_value(t.rev) AS DOUBLE) END AS revenue_share,
       CASE WHEN any_value(t.n) <> 0 THEN CAST(count(*) AS DOUBLE) / any_value(t.n) END AS orders_share
FROM j, t GROUP BY country
