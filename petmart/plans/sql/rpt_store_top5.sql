SELECT s.name AS store, sum(f.revenue) AS store_revenue
FROM star_facts f JOIN star_stores s USING (store_key)
GROUP BY s.name
ORDER BY store_revenue DESC NULLS LAST, store ASC NULLS FIRST
LIMIT 5
