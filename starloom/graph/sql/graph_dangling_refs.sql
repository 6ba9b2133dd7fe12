SELECT DISTINCT *
FROM (
    SELECT
        *,
        src NOT IN (SELECT node_id FROM dep_nodes) AS src_missing,
        dst NOT IN (SELECT node_id FROM dep_nodes) AS dst_missing
    FROM dep_edges
)
WHERE src_missing OR dst_missing
