SELECT c.customer_nk, c.fname, c.lname, sum(f.revenue) AS lifetime_value
FROM star_facts f JOIN star_customers c USING (customer_key)
GROUP BY c.customer_nk, c.fname, c.lname
ORDER BY lifetime_value DESC NULLS LAST, customer_nk ASC NULLS FIRST, fname ASC NULLS FIRST, lname ASC NULLS FIRST
LIMIT 10
