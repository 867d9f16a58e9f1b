SELECT year(sale_date) AS yr, month(sale_date) AS mn,
       CASE WHEN count(revenue) > 0 THEN sign(sum(revenue)) * ((2 * abs(sum(cast(revenue * 100 AS BIGINT))) * 1 + count(revenue) * 1) // (2 * count(revenue) * 1)) / 100.0 END AS avg_basket,
       count(*) AS orders
FROM star_facts GROUP BY 1, 2
