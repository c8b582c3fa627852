-- Mean price per product ranked from highest.
SELECT product, avg(price) AS mean_price,
       CAST(row_number() OVER (ORDER BY avg(price) DESC, product) AS INTEGER) AS position
FROM shop_orders GROUP BY product
