SELECT
    c_custkey AS sk_customer, o_orderdate::DATE AS sk_date, p_partkey AS sk_part, s_suppkey AS sk_supplier,
    count(l_linenumber)::INT AS count_lines
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
