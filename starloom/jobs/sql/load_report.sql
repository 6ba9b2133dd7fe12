-- uses: loaded_fact_rental
SELECT table_name, built_rows, built_rows - loaded_rows AS rejected_rows, loaded_rows
FROM (VALUES
    ('dim_customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM loaded_dim_customer)),
    ('dim_staff', (SELECT count(*) FROM dim_staff), (SELECT count(*) FROM loaded_dim_staff)),
    ('dim_date', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM loaded_dim_date)),
    ('dim_store', (SELECT count(*) FROM dim_store), (SELECT count(*) FROM loaded_dim_store)),
    ('dim_film', (SELECT count(*) FROM dim_film), (SELECT count(*) FROM loaded_dim_film)),
    ('fact_rental', (SELECT count(*) FROM fact_rental), (SELECT count(*) FROM loaded_fact_rental))
) AS counts (table_name, built_rows, loaded_rows)
