-- uses: graph_union_edges
SELECT src, dst, count(*) AS edges FROM graph_union_edges GROUP BY ALL HAVING count(*) > 1
