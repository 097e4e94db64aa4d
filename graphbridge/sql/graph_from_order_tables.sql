WITH named AS (
  SELECT 'PLACED' AS type, o_custkey AS source_key, o_orderkey AS target_key FROM orders
    WHERE o_custkey IN (SELECT c_custkey FROM customer)
  UNION ALL SELECT 'CONTAINS', l_orderkey, l_partkey FROM lineitem
    WHERE l_orderkey IN (SELECT o_orderkey FROM orders) AND l_partkey IN (SELECT p_partkey FROM part)
  UNION ALL SELECT 'SUPPLIES', l_suppkey, l_partkey FROM lineitem
    WHERE l_suppkey IN (SELECT s_suppkey FROM supplier) AND l_partkey IN (SELECT p_partkey FROM part)
  UNION ALL SELECT 'CUSTOMER_IN', c_custkey, c_nationkey FROM customer WHERE c_nationkey IN (SELECT n_nationkey FROM nation)
  UNION ALL SELECT 'SUPPLIER_IN', s_suppkey, s_nationkey FROM supplier WHERE s_nationkey IN (SELECT n_nationkey FROM nation)
  UNION ALL SELECT 'NATION_IN', n_nationkey, n_regionkey FROM nation
    WHERE n_nationkey IS NOT NULL AND n_regionkey IN (SELECT r_regionkey FROM region))
SELECT type, source_key, target_key, count(*) AS row_count FROM named GROUP BY ALL
