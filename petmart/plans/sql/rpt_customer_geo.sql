SELECT c.country, count(DISTINCT c.customer_nk) AS unique_customers, sum(f.revenue) AS country_revenue
FROM star_facts f JOIN star_customers c USING (customer_key)
GROUP BY c.country
