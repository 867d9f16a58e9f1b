SELECT f.customer_key, f.product_key, count(*) AS purchases, sum(f.qty) AS units, sum(f.revenue) AS revenue
FROM star_facts f
WHERE f.customer_key IN (SELECT customer_key FROM star_customers)
  AND f.product_key IN (SELECT product_key FROM star_products)
GROUP BY f.customer_key, f.product_key
