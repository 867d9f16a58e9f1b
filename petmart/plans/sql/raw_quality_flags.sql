SELECT 'customer_first_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE customer_first_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_first_name) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_last_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE customer_last_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_last_name) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_email' AS column_name, 200 AS max_length, count(*) FILTER (WHERE customer_email IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_email) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_country' AS column_name, 100 AS max_length, count(*) FILTER (WHERE customer_country IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_country) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_postal_code' AS column_name, 20 AS max_length, count(*) FILTER (WHERE customer_postal_code IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_postal_code) > 20) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_pet_type' AS column_name, 50 AS max_length, count(*) FILTER (WHERE customer_pet_type IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_pet_type) > 50) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_pet_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE customer_pet_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_pet_name) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'customer_pet_breed' AS column_name, 100 AS max_length, count(*) FILTER (WHERE customer_pet_breed IS NULL) AS null_rows, count(*) FILTER (WHERE length(customer_pet_breed) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'seller_first_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE seller_first_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(seller_first_name) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'seller_last_name' AS column_name, 100 AS max_length, count(*) FILTER (WHERE seller_last_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(seller_last_name) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'seller_email' AS column_name, 200 AS max_length, count(*) FILTER (WHERE seller_email IS NULL) AS null_rows, count(*) FILTER (WHERE length(seller_email) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'seller_country' AS column_name, 100 AS max_length, count(*) FILTER (WHERE seller_country IS NULL) AS null_rows, count(*) FILTER (WHERE length(seller_country) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'seller_postal_code' AS column_name, 20 AS max_length, count(*) FILTER (WHERE seller_postal_code IS NULL) AS null_rows, count(*) FILTER (WHERE length(seller_postal_code) > 20) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_name' AS column_name, 200 AS max_length, count(*) FILTER (WHERE product_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_name) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_category' AS column_name, 100 AS max_length, count(*) FILTER (WHERE product_category IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_category) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'sale_date' AS column_name, 20 AS max_length, count(*) FILTER (WHERE sale_date IS NULL) AS null_rows, count(*) FILTER (WHERE length(sale_date) > 20) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_name' AS column_name, 200 AS max_length, count(*) FILTER (WHERE store_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_name) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_location' AS column_name, 300 AS max_length, count(*) FILTER (WHERE store_location IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_location) > 300) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_city' AS column_name, 100 AS max_length, count(*) FILTER (WHERE store_city IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_city) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_state' AS column_name, 100 AS max_length, count(*) FILTER (WHERE store_state IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_state) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_country' AS column_name, 100 AS max_length, count(*) FILTER (WHERE store_country IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_country) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_phone' AS column_name, 50 AS max_length, count(*) FILTER (WHERE store_phone IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_phone) > 50) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'store_email' AS column_name, 200 AS max_length, count(*) FILTER (WHERE store_email IS NULL) AS null_rows, count(*) FILTER (WHERE length(store_email) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'pet_category' AS column_name, 50 AS max_length, count(*) FILTER (WHERE pet_category IS NULL) AS null_rows, count(*) FILTER (WHERE length(pet_category) > 50) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_color' AS column_name, 50 AS max_length, count(*) FILTER (WHERE product_color IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_color) > 50) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_size' AS column_name, 20 AS max_length, count(*) FILTER (WHERE product_size IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_size) > 20) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_brand' AS column_name, 100 AS max_length, count(*) FILTER (WHERE product_brand IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_brand) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_material' AS column_name, 100 AS max_length, count(*) FILTER (WHERE product_material IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_material) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_release_date' AS column_name, 20 AS max_length, count(*) FILTER (WHERE product_release_date IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_release_date) > 20) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'product_expiry_date' AS column_name, 20 AS max_length, count(*) FILTER (WHERE product_expiry_date IS NULL) AS null_rows, count(*) FILTER (WHERE length(product_expiry_date) > 20) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_name' AS column_name, 200 AS max_length, count(*) FILTER (WHERE supplier_name IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_name) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_contact' AS column_name, 200 AS max_length, count(*) FILTER (WHERE supplier_contact IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_contact) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_email' AS column_name, 200 AS max_length, count(*) FILTER (WHERE supplier_email IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_email) > 200) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_phone' AS column_name, 50 AS max_length, count(*) FILTER (WHERE supplier_phone IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_phone) > 50) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_address' AS column_name, 300 AS max_length, count(*) FILTER (WHERE supplier_address IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_address) > 300) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_city' AS column_name, 100 AS max_length, count(*) FILTER (WHERE supplier_city IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_city) > 100) AS over_limit, count(*) AS rows FROM mock_data
UNION ALL SELECT 'supplier_country' AS column_name, 100 AS max_length, count(*) FILTER (WHERE supplier_country IS NULL) AS null_rows, count(*) FILTER (WHERE length(supplier_country) > 100) AS over_limit, count(*) AS rows FROM mock_data
