SELECT coalesce(customer_key, 0) AS customer_key, coalesce(customer_nk, 0) AS customer_nk,
       coalesce(fname, '') AS fname, coalesce(lname, '') AS lname, coalesce(age, 0) AS age,
       coalesce(email, '') AS email, coalesce(country, '') AS country, coalesce(zip_code, '') AS zip_code,
       coalesce(pet_type, '') AS pet_type, coalesce(pet_name, '') AS pet_name,
       coalesce(pet_breed, '') AS pet_breed, coalesce(pet_cat, '') AS pet_cat
FROM star_customers
