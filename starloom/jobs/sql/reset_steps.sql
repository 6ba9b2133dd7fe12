-- uses: dim_date, dim_staff
SELECT
    step,
    outcome,
    warehouse_listed,
    (SELECT count(*) FROM rentals) + (SELECT count(*) FROM staff) AS source_rows,
    if(warehouse_listed, (SELECT count(*) FROM dim_date) + (SELECT count(*) FROM dim_staff), 0) AS warehouse_rows
FROM (VALUES
    (1, 'refused', true), (2, 'refused', true), (3, 'dropped', false), (4, 'not_found', false), (5, 'rebuilt', true)
) AS steps (step, outcome, warehouse_listed)
