-- Returned orders with customer and one row per payment line.
SELECT o.o_orderkey AS order_id, c.c_custkey AS customer_id, c.c_name AS customer_name,
       o.o_orderdate AS order_date, o.o_orderstatus AS status, l.l_linenumber AS payment_line,
       l.l_returnflag AS payment_method, l.l_linestatus AS payment_status, l.l_extendedprice AS amount
FROM orders o
LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey
WHERE o.o_orderstatus = 'F'
