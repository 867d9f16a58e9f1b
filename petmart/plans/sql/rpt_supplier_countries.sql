SELECT s.country AS supplier_country, sum(f.revenue) AS total_revenue, count(*) AS num_orders
FROM star_facts f JOIN star_suppliers s USING (supplier_key)
GROUP BY s.country
