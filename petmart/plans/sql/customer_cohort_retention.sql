WITH sales AS (
  SELECT c.customer_nk, 12 * year(f.sale_date) + month(f.sale_date) - 1 AS month_no, f.revenue
  FROM star_facts f JOIN star_customers c USING (customer_key)
  WHERE c.customer_nk IS NOT NULL AND f.sale_date IS NOT NULL
), cohorts AS (
  SELECT customer_nk, min(month_no) AS cohort FROM sales GROUP BY customer_nk
), sizes AS (
  SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort
)
SELECT cohort // 12 AS cohort_yr, cohort % 12 + 1 AS cohort_mn, month_no - cohort AS months_since,
       any_value(customers) AS cohort_customers, count(DISTINCT customer_nk) AS active_customers,
       count(DISTINCT customer_nk) / any_value(customers) AS retention, sum(revenue) AS revenue
FROM sales JOIN cohorts USING (customer_nk) JOIN sizes USING (cohort)
GROUP BY cohort, month_no
