-- Successful and failed payments per method.
SELECT l_returnflag AS payment_method,
       count(*) FILTER (WHERE l_linestatus = 'F') AS successful,
       count(*) FILTER (WHERE l_linestatus = 'O') AS failed
FROM lineitem GROUP BY l_returnflag
