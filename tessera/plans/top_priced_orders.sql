-- The ten most expensive order messages.
SELECT CAST(row_number() OVER (ORDER BY price DESC, record_offset) AS INTEGER) AS rank,
       record_offset, order_id, product, price
FROM shop_orders ORDER BY price DESC, record_offset LIMIT 10
