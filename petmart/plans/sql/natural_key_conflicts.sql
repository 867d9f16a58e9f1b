SELECT 'customers' AS dimension, sum(r) AS rows, count(*) AS natural_keys,
       count(*) FILTER (WHERE t > 1) AS conflicting_keys, coalesce(sum(r) FILTER (WHERE t > 1), 0) AS conflicting_rows
FROM (SELECT sale_customer_id, count(*) AS t, sum(r) AS r
      FROM (SELECT sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, pet_category, count(*) AS r FROM mock_data GROUP BY sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, pet_category) x
      GROUP BY sale_customer_id) y
UNION ALL
SELECT 'sellers' AS dimension, sum(r) AS rows, count(*) AS natural_keys,
       count(*) FILTER (WHERE t > 1) AS conflicting_keys, coalesce(sum(r) FILTER (WHERE t > 1), 0) AS conflicting_rows
FROM (SELECT sale_seller_id, count(*) AS t, sum(r) AS r
      FROM (SELECT sale_seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code, count(*) AS r FROM mock_data GROUP BY sale_seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code) x
      GROUP BY sale_seller_id) y
UNION ALL
SELECT 'products' AS dimension, sum(r) AS rows, count(*) AS natural_keys,
       count(*) FILTER (WHERE t > 1) AS conflicting_keys, coalesce(sum(r) FILTER (WHERE t > 1), 0) AS conflicting_rows
FROM (SELECT sale_product_id, count(*) AS t, sum(r) AS r
      FROM (SELECT sale_product_id, product_name, product_category, product_price, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date, count(*) AS r FROM mock_data GROUP BY sale_product_id, product_name, product_category, product_price, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, product_release_date, product_expiry_date) x
      GROUP BY sale_product_id) y
UNION ALL
SELECT 'stores' AS dimension, sum(r) AS rows, count(*) AS natural_keys,
       count(*) FILTER (WHERE t > 1) AS conflicting_keys, coalesce(sum(r) FILTER (WHERE t > 1), 0) AS conflicting_rows
FROM (SELECT store_name, store_city, store_country, count(*) AS t, sum(r) AS r
      FROM (SELECT store_name, store_city, store_country, store_location, store_state, store_phone, store_email, count(*) AS r FROM mock_data GROUP BY store_name, store_city, store_country, store_location, store_state, store_phone, store_email) x
      GROUP BY store_name, store_city, store_country) y
UNION ALL
SELECT 'suppliers' AS dimension, sum(r) AS rows, count(*) AS natural_keys,
       count(*) FILTER (WHERE t > 1) AS conflicting_keys, coalesce(sum(r) FILTER (WHERE t > 1), 0) AS conflicting_rows
FROM (SELECT supplier_name, supplier_email, count(*) AS t, sum(r) AS r
      FROM (SELECT supplier_name, supplier_email, supplier_contact, supplier_phone, supplier_address, supplier_city, supplier_country, count(*) AS r FROM mock_data GROUP BY supplier_name, supplier_email, supplier_contact, supplier_phone, supplier_address, supplier_city, supplier_country) x
      GROUP BY supplier_name, supplier_email) y
