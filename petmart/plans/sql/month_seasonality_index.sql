WITH m AS (
  SELECT year(sale_date) AS yr, month(sale_date) AS mn, sum(revenue) AS monthly_revenue
  FROM star_facts WHERE sale_date IS NOT NULL GROUP BY 1, 2
  HAVING sum(revenue) IS NOT NULL
), o AS (SELECT avg(CAST(monthly_revenue AS DOUBLE)) AS overall FROM m)
SELECT mn, count(*) AS months_present, avg(CAST(monthly_revenue AS DOUBLE)) AS avg_month_revenue,
       CASE WHEN any_value(o.overall) <> 0 THEN avg(CAST(monthly_revenue AS DOUBLE)) / any_value(o.overall) END AS seasonality_index
FROM m, o GROUP BY mn
