SELECT s.name AS supplier, sum(f.revenue) AS supplier_revenue
FROM star_facts f JOIN star_suppliers s USING (supplier_key)
GROUP BY s.name
ORDER BY supplier_revenue DESC NULLS LAST, supplier ASC NULLS FIRST
LIMIT 5
