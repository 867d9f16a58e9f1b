SELECT p.product_key, p.title, p.category, p.rating, p.num_reviews,
       count(f.product_key) AS sales, coalesce(sum(f.qty), 0) AS units_sold
FROM star_products p LEFT JOIN star_facts f USING (product_key)
GROUP BY p.product_key, p.title, p.category, p.rating, p.num_reviews
