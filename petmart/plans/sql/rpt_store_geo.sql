SELECT s.city, s.country, sum(f.revenue) AS location_revenue, count(*) AS transactions
FROM star_facts f JOIN star_stores s USING (store_key)
GROUP BY s.city, s.country
