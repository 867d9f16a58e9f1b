SELECT sale_date, count(*) AS rows FROM mock_data
WHERE NOT coalesce(regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(sale_date, '%m/%d/%Y') IS NOT NULL, false)
GROUP BY sale_date
