-- Summary statistics of price and quantity.
SELECT 'price' AS "column", count(price) AS count, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM shop_orders
UNION ALL
SELECT 'quantity', count(quantity), avg(quantity), stddev_samp(quantity), min(quantity)::DOUBLE,
       quantile_cont(quantity::DOUBLE, 0.25), quantile_cont(quantity::DOUBLE, 0.5),
       quantile_cont(quantity::DOUBLE, 0.75), max(quantity)::DOUBLE
FROM shop_orders
