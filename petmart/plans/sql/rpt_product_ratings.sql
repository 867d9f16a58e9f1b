SELECT p.title AS product, p.category,
       CASE WHEN count(p.rating) > 0 THEN sign(sum(p.rating)) * ((2 * abs(sum(cast(p.rating * 10 AS BIGINT))) * 10 + count(p.rating) * 1) // (2 * count(p.rating) * 1)) / 100.0 END AS mean_rating,
       sum(p.num_reviews) AS review_count
FROM star_facts f JOIN star_products p USING (product_key)
GROUP BY p.title, p.category
