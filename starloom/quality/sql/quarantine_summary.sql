-- uses: loaded_fact_rental
WITH built AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, key) AS holders
    FROM (
        SELECT 'dim_customer' AS table_name, sk_customer::TEXT AS key, MAP {'name': name, 'email': email} AS cells
        FROM dim_customer
        UNION ALL
        SELECT 'dim_staff', sk_staff, MAP {'name': name, 'email': email} FROM dim_staff
        UNION ALL
        SELECT
            'dim_date', sk_date,
            MAP {
                'sk_date': sk_date::TEXT, 'quarter_name': quarter_name::TEXT, 'year': year::TEXT,
                'month': month::TEXT, 'day': day::TEXT
            }
        FROM dim_date
        UNION ALL
        SELECT
            'dim_store', sk_store,
            MAP {'name': name, 'address': address, 'city': city, 'state': state, 'country': country}
        FROM dim_store
        UNION ALL
        SELECT
            'dim_film', sk_film,
            MAP {
                'rating_code': rating_code, 'film_duration': film_duration::TEXT,
                'rental_duration': rental_duration::TEXT, 'language': language,
                'release_year': release_year::TEXT, 'title': title
            }
        FROM dim_film
    )
),
problem_lists AS (
    SELECT
        table_name,
        [
            CASE
                WHEN cell.value IS NULL THEN 'null:' || cell.key
                WHEN length(rtrim(cell.value, ' ')) > if(cell.key = 'title', 255, 100) THEN 'too_long:' || cell.key
            END
            FOR cell IN map_entries(cells)
        ] || [if(holders > 1, 'repeated:' || replace(table_name, 'dim_', 'sk_'), NULL)] AS problems
    FROM built
    UNION ALL
    SELECT
        'fact_rental',
        [
            if(sk_customer IN (SELECT sk_customer FROM loaded_dim_customer), NULL, 'unknown:sk_customer'),
            if(sk_date IN (SELECT sk_date FROM loaded_dim_date), NULL, 'unknown:sk_date'),
            if(sk_store IN (SELECT sk_store FROM loaded_dim_store), NULL, 'unknown:sk_store'),
            if(sk_film IN (SELECT sk_film FROM loaded_dim_film), NULL, 'unknown:sk_film'),
            if(sk_staff IN (SELECT sk_staff FROM loaded_dim_staff), NULL, 'unknown:sk_staff')
        ]
    FROM fact_rental
)
SELECT table_name, problem, count(*) AS rejected_rows, count(*) FILTER (list_count(problems) = 1) AS sole_cause_rows
FROM (SELECT *, unnest(problems) AS problem FROM problem_lists)
WHERE problem IS NOT NULL
GROUP BY ALL
