SELECT tier, count(*) AS n_products FROM product_stats GROUP BY tier
