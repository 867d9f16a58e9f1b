WITH k AS (
  SELECT 'star_facts' AS table_name, fact_id AS k FROM star_facts
  UNION ALL SELECT 'star_customers', customer_key FROM star_customers
  UNION ALL SELECT 'star_sellers', seller_key FROM star_sellers
  UNION ALL SELECT 'star_products', product_key FROM star_products
  UNION ALL SELECT 'star_stores', store_key FROM star_stores
  UNION ALL SELECT 'star_suppliers', supplier_key FROM star_suppliers
), g AS (SELECT table_name, k, count(*) AS n FROM k GROUP BY table_name, k)
SELECT table_name, sum(n) AS rows, count(k) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys
FROM g GROUP BY table_name
