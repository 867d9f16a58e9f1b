WITH t AS (SELECT count(*) AS n, coalesce(sum(revenue), 0) AS rev FROM star_facts),
k AS (
  SELECT 'time' AS report_join, count(*) AS n, coalesce(sum(revenue), 0) AS rev FROM star_facts
  UNION ALL SELECT 'customer', count(*), coalesce(sum(revenue), 0) FROM star_facts WHERE customer_key IN (SELECT customer_key FROM star_customers)
  UNION ALL SELECT 'product', count(*), coalesce(sum(revenue), 0) FROM star_facts WHERE product_key IN (SELECT product_key FROM star_products)
  UNION ALL SELECT 'store', count(*), coalesce(sum(revenue), 0) FROM star_facts WHERE store_key IN (SELECT store_key FROM star_stores)
  UNION ALL SELECT 'supplier', count(*), coalesce(sum(revenue), 0) FROM star_facts WHERE supplier_key IN (SELECT supplier_key FROM star_suppliers)
  UNION ALL SELECT 'supplier_product', count(*), coalesce(sum(revenue), 0) FROM star_facts
    WHERE supplier_key IN (SELECT supplier_key FROM star_suppliers) AND product_key IN (SELECT product_key FROM star_products)
)
SELECT report_join, k.n AS facts_kept, k.rev AS revenue_kept, t.n - k.n AS facts_dropped, t.rev - k.rev AS revenue_dropped FROM k, t
