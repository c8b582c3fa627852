-- Rentals needed to cover the cost, rounded up; null when the rate is 0 or null.
SELECT p_partkey, CAST(ceil(p_retailprice / nullif(p_size, 0)) AS BIGINT) AS break_even FROM part
