WITH y AS (
  SELECT year(sale_date) AS yr, sum(revenue) AS annual_revenue
  FROM star_facts WHERE sale_date IS NOT NULL GROUP BY 1
)
SELECT y.yr, y.annual_revenue, p.annual_revenue AS prev_year_revenue,
       y.annual_revenue - p.annual_revenue AS yoy_change,
       CASE WHEN p.annual_revenue <> 0 THEN 100.0 * CAST(y.annual_revenue - p.annual_revenue AS DOUBLE) / CAST(p.annual_revenue AS DOUBLE) END AS yoy_pct
FROM y LEFT JOIN y p ON p.yr = y.yr - 1
