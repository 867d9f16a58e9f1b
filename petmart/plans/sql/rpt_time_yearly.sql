SELECT year(sale_date) AS yr, sum(revenue) AS annual_revenue, count(*) AS annual_orders
FROM star_facts GROUP BY 1
