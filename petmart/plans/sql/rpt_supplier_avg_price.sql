SELECT s.name AS supplier, CASE WHEN count(p.unit_price) > 0 THEN sign(sum(p.unit_price)) * ((2 * abs(sum(cast(p.unit_price * 100 AS BIGINT))) * 1 + count(p.unit_price) * 1) // (2 * count(p.unit_price) * 1)) / 100.0 END AS mean_price
FROM star_facts f JOIN star_suppliers s USING (supplier_key) JOIN star_products p USING (product_key)
GROUP BY s.name
