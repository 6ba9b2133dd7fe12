-- uses: load_report
WITH offered AS (
    SELECT
        *,
        -- All keys of the fact but the customer come from the offered dimensions themselves.
        CASE table_name
            WHEN 'fact_rental' THEN (SELECT count(*) FROM fact_rental ANTI JOIN dim_customer USING (sk_customer))
            ELSE rejected_rows
        END AS bad_rows
    FROM load_report
)
SELECT
    table_name,
    built_rows AS offered_rows,
    bad_rows,
    max(bad_rows) OVER () = 0 AS published,
    if(max(bad_rows) OVER () = 0, built_rows, loaded_rows) AS stored_rows
FROM offered
