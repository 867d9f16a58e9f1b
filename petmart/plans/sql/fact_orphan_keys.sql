WITH v AS (
  SELECT 'customer_key' AS fk_column, customer_key AS v, customer_key IN (SELECT customer_key FROM star_customers) AS hit FROM star_facts
  UNION ALL SELECT 'seller_key', seller_key, seller_key IN (SELECT seller_key FROM star_sellers) FROM star_facts
  UNION ALL SELECT 'product_key', product_key, product_key IN (SELECT product_key FROM star_products) FROM star_facts
  UNION ALL SELECT 'store_key', store_key, store_key IN (SELECT store_key FROM star_stores) FROM star_facts
  UNION ALL SELECT 'supplier_key', supplier_key, supplier_key IN (SELECT supplier_key FROM star_suppliers) FROM star_facts
)
SELECT fk_column, count(*) AS facts,
       count(*) FILTER (WHERE v IS NULL) AS null_keys,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS orphan_keys,
       count(*) FILTER (WHERE v IS NOT NULL AND hit) AS matched,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS orphan_values
FROM v GROUP BY fk_column
