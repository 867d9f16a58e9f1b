SELECT p.category, year(f.sale_date) AS yr, month(f.sale_date) AS mn,
       sum(f.revenue) AS category_revenue, sum(f.qty) AS units_sold, count(*) AS sales
FROM star_facts f JOIN star_products p USING (product_key)
GROUP BY p.category, year(f.sale_date), month(f.sale_date)
