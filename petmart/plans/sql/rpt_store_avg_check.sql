SELECT s.name AS store, sum(f.revenue) AS total_rev, count(*) AS orders,
       CASE WHEN sum(f.revenue) IS NOT NULL THEN
         sign(sum(f.revenue)) * ((2 * abs(sum(cast(f.revenue * 100 AS BIGINT))) + count(*)) // (2 * count(*))) / 100.0
       END AS avg_check
FROM star_facts f JOIN star_stores s USING (store_key)
GROUP BY s.name
