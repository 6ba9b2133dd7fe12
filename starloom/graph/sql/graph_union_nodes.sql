WITH entries AS (
    SELECT node_id, graph_id, generate_subscripts(attrs, 1) AS place, unnest(attrs, recursive := true)
    FROM dep_nodes
),
winners AS (
    SELECT node_id, attr_name, attr_value, graph_id
    FROM entries
    WHERE attr_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id, attr_name ORDER BY graph_id, place DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT node_id, NULL, NULL, min(graph_id) FROM dep_nodes ANTI JOIN winners USING (node_id) GROUP BY node_id
