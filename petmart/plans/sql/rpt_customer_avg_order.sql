SELECT c.customer_nk, c.fname, c.lname, sum(f.revenue) AS total_spent, count(*) AS num_orders,
       CASE WHEN sum(f.revenue) IS NOT NULL THEN
         sign(sum(f.revenue)) * ((2 * abs(sum(cast(f.revenue * 100 AS BIGINT))) + count(*)) // (2 * count(*))) / 100.0
       END AS avg_order_value
FROM star_facts f JOIN star_customers c USING (customer_key)
GROUP BY c.customer_nk, c.fname, c.lname
