WITH numbered AS (
  SELECT row_number() OVER () AS row_id, * FROM mock_data
), cells AS (
  UNPIVOT (SELECT row_id, CAST(COLUMNS(* EXCLUDE row_id) AS VARCHAR) FROM numbered)
  ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE v
), keys AS (
  SELECT row_id, 'customers' AS entity, CAST(sale_customer_id AS VARCHAR) AS k FROM numbered WHERE sale_customer_id IS NOT NULL
  UNION ALL SELECT row_id, 'sellers', CAST(sale_seller_id AS VARCHAR) FROM numbered WHERE sale_seller_id IS NOT NULL
  UNION ALL SELECT row_id, 'products', CAST(sale_product_id AS VARCHAR) FROM numbered WHERE sale_product_id IS NOT NULL
  UNION ALL SELECT row_id, 'stores', CAST([store_name, store_city, store_country] AS VARCHAR) FROM numbered
    WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND store_country IS NOT NULL
  UNION ALL SELECT row_id, 'suppliers', CAST([supplier_name, supplier_email] AS VARCHAR) FROM numbered
    WHERE supplier_name IS NOT NULL AND supplier_email IS NOT NULL
), per_value AS (
  SELECT entity, column_name, k, v, count(*) AS n FROM keys JOIN cells USING (row_id) GROUP BY ALL
), per_key AS (
  SELECT entity, column_name, k, sum(n) AS n, max(n) AS most FROM per_value GROUP BY ALL HAVING sum(n) > 1
), pairs AS (
  SELECT entity, column_name
  FROM (SELECT unnest(['customers', 'sellers', 'products', 'stores', 'suppliers']) AS entity),
       (SELECT column_name FROM (DESCRIBE mock_data))
)
SELECT entity, column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS counted_rows, CAST(coalesce(sum(most), 0) AS BIGINT) AS agreeing_rows,
       sum(most) / sum(n) AS agreement
FROM pairs LEFT JOIN per_key USING (entity, column_name) GROUP BY ALL
