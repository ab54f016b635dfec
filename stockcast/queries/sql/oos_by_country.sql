SELECT country, count(*) AS n_products, count(*) FILTER (is_oos) AS n_oos,
       count(*) FILTER (is_oos) / count(*) AS oos_rate
FROM oos_kpis
WHERE country IS NOT NULL
GROUP BY country
HAVING count(*) >= 5
ORDER BY oos_rate DESC, country
LIMIT 15
