WITH bought AS (
  SELECT DISTINCT c.customer_nk, f.product_key
  FROM star_facts f JOIN star_customers c USING (customer_key) JOIN star_products p USING (product_key)
  WHERE c.customer_nk IS NOT NULL
), buyers AS (
  SELECT product_key, count(*) AS n FROM bought GROUP BY product_key
), pairs AS (
  SELECT a.product_key, b.product_key AS other_product_key, count(*) AS common_buyers
  FROM bought a JOIN bought b USING (customer_nk) WHERE a.product_key <> b.product_key GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY common_buyers DESC, other_product_key) AS rank FROM pairs
)
SELECT r.product_key, r.rank, r.other_product_key, r.common_buyers, r.common_buyers / p.n AS share,
       r.common_buyers / p.n / (o.n / (SELECT count(DISTINCT customer_nk) FROM bought)) AS lift
FROM ranked r JOIN buyers p ON p.product_key = r.product_key JOIN buyers o ON o.product_key = r.other_product_key
WHERE r.rank <= 10
