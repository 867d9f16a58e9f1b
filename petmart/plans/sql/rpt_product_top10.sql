SELECT p.title AS product, sum(f.qty) AS units_sold, sum(f.revenue) AS gross_revenue
FROM star_facts f JOIN star_products p USING (product_key)
GROUP BY p.title
ORDER BY units_sold DESC NULLS LAST, product ASC NULLS FIRST
LIMIT 10
