WITH m AS (
  SELECT year(sale_date) AS yr, month(sale_date) AS mn, sum(revenue) AS monthly_revenue
  FROM star_facts WHERE sale_date IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT m.yr, m.mn, m.monthly_revenue, pm.monthly_revenue AS prev_month_revenue, py.monthly_revenue AS prev_year_revenue
  FROM m
  LEFT JOIN m pm ON pm.yr * 12 + pm.mn = m.yr * 12 + m.mn - 1
  LEFT JOIN m py ON py.yr = m.yr - 1 AND py.mn = m.mn
)
SELECT yr, mn, monthly_revenue, prev_month_revenue, prev_year_revenue,
       monthly_revenue - prev_month_revenue AS mom_change,
       monthly_revenue - prev_year_revenue AS yoy_change,
       CASE WHEN prev_month_revenue <> 0 THEN 100.0 * CAST(monthly_revenue - prev_month_revenue AS DOUBLE) / CAST(prev_month_revenue AS DOUBLE) END AS mom_pct,
       CASE WHEN prev_year_revenue <> 0 THEN 100.0 * CAST(monthly_revenue - prev_year_revenue AS DOUBLE) / CAST(prev_year_revenue AS DOUBLE) END AS yoy_pct
FROM j
