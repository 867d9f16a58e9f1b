WITH a AS (SELECT max(sale_date) AS as_of FROM star_facts),
c AS (
  SELECT c.customer_nk, max(f.sale_date) AS last_sale, count(*) AS frequency, sum(f.revenue) AS monetary
  FROM star_facts f JOIN star_customers c USING (customer_key)
  WHERE c.customer_nk IS NOT NULL GROUP BY c.customer_nk
), d AS (
  SELECT customer_nk, CAST(date_diff('day', last_sale, a.as_of) AS INTEGER) AS recency_days, frequency, monetary FROM c, a
), ranked AS (
  SELECT *,
    CASE WHEN recency_days IS NOT NULL THEN rank() OVER (PARTITION BY recency_days IS NULL ORDER BY recency_days DESC) END AS rr,
    count(recency_days) OVER () AS nr,
    CASE WHEN frequency IS NOT NULL THEN rank() OVER (PARTITION BY frequency IS NULL ORDER BY frequency ASC) END AS fr,
    count(frequency) OVER () AS nf,
    CASE WHEN monetary IS NOT NULL THEN rank() OVER (PARTITION BY monetary IS NULL ORDER BY monetary ASC) END AS mr,
    count(monetary) OVER () AS nm
  FROM d
), s AS (
  SELECT customer_nk, recency_days, frequency, monetary,
    CAST(least(5, 1 + floor(CASE WHEN nr <= 1 THEN 0.0 ELSE CAST(rr - 1 AS DOUBLE) / (nr - 1) END * 5)) AS INTEGER) AS r_score,
    CAST(least(5, 1 + floor(CASE WHEN nf <= 1 THEN 0.0 ELSE CAST(fr - 1 AS DOUBLE) / (nf - 1) END * 5)) AS INTEGER) AS f_score,
    CAST(least(5, 1 + floor(CASE WHEN nm <= 1 THEN 0.0 ELSE CAST(mr - 1 AS DOUBLE) / (nm - 1) END * 5)) AS INTEGER) AS m_score
  FROM ranked
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s
