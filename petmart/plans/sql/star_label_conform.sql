WITH cells AS (
  SELECT 'star_customers' AS table_name, 'country' AS column_name, country AS label FROM star_customers
  UNION ALL SELECT 'star_products' AS table_name, 'title' AS column_name, title AS label FROM star_products
  UNION ALL SELECT 'star_products' AS table_name, 'category' AS column_name, category AS label FROM star_products
  UNION ALL SELECT 'star_stores' AS table_name, 'name' AS column_name, name AS label FROM star_stores
  UNION ALL SELECT 'star_stores' AS table_name, 'city' AS column_name, city AS label FROM star_stores
  UNION ALL SELECT 'star_stores' AS table_name, 'country' AS column_name, country AS label FROM star_stores
  UNION ALL SELECT 'star_suppliers' AS table_name, 'name' AS column_name, name AS label FROM star_suppliers
  UNION ALL SELECT 'star_suppliers' AS table_name, 'country' AS column_name, country AS label FROM star_suppliers
), counted AS (
  SELECT table_name, column_name, label, lower(trim(label, ' ')) AS thing, count(*) AS dim_rows
  FROM cells WHERE label IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, label,
       first_value(trim(label, ' ')) OVER (PARTITION BY table_name, column_name, thing ORDER BY dim_rows DESC, label) AS conformed,
       dim_rows, count(*) OVER (PARTITION BY table_name, column_name, thing) AS spellings
FROM counted
