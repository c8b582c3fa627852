-- Orders with quantity above 2, marked processed.
SELECT record_offset, order_id, product, quantity, price, ts_seconds, 'processed' AS status
FROM shop_orders WHERE quantity > 2
