WITH days AS (
  SELECT sale_customer_id, try_strptime(sale_date, '%m/%d/%Y')::DATE AS day, min(customer_country) AS country
  FROM mock_data
  WHERE sale_customer_id IS NOT NULL AND customer_country IS NOT NULL
    AND regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(sale_date, '%m/%d/%Y') IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT customer_country) = 1
), moves AS (
  SELECT * FROM days
  QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY sale_customer_id ORDER BY day)
)
SELECT sale_customer_id, row_number() OVER w AS version, country, day AS valid_from, lead(day) OVER w - 1 AS valid_to
FROM moves WINDOW w AS (PARTITION BY sale_customer_id ORDER BY day)
