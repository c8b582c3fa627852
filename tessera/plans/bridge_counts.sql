-- Parts linked to more than five distinct existing suppliers.
SELECT p.p_partkey, p.p_name, x.partners
FROM part p JOIN (
  SELECT l_partkey, count(DISTINCT l_suppkey) AS partners FROM lineitem
  WHERE l_suppkey IN (SELECT s_suppkey FROM supplier) GROUP BY l_partkey
) x ON x.l_partkey = p.p_partkey
WHERE x.partners > 5
