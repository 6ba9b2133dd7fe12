SELECT src, dst, edge_key, min(graph_id) AS graph_id, count(DISTINCT graph_id) AS graphs
FROM dep_edges
GROUP BY ALL
