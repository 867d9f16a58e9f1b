SELECT p.category, sum(f.revenue) AS category_revenue
FROM star_facts f JOIN star_products p USING (product_key)
GROUP BY p.category
