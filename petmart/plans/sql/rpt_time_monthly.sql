SELECT year(sale_date) AS yr, month(sale_date) AS mn, sum(revenue) AS monthly_revenue,
       sum(qty) AS monthly_units, count(*) AS num_transactions
FROM star_facts GROUP BY 1, 2
