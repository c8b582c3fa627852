-- Processed orders above price 100 with the order time formatted in UTC.
SELECT record_offset, order_id, product, quantity, price, 'processed' AS status,
       strftime(make_timestamp(CAST(floor(ts_seconds) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS order_time
FROM shop_orders WHERE quantity > 2 AND price > 100
