SELECT p.title AS product, p.category, sum(p.num_reviews) AS reviews_total, sum(f.qty) AS units_sold
FROM star_facts f JOIN star_products p USING (product_key)
GROUP BY p.title, p.category
