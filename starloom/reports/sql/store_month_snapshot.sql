-- uses: fact_rental
WITH active AS (
    SELECT sk_store, date_trunc('month', sk_date)::DATE AS month_start, sum(count_rentals)::BIGINT AS rentals
    FROM fact_rental
    GROUP BY ALL
),
months AS (
    SELECT sk_store, month_start, coalesce(rentals, 0) AS rentals
    FROM (
        SELECT
            sk_store,
            unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM active
        GROUP BY sk_store
    )
    LEFT JOIN active USING (sk_store, month_start)
)
SELECT
    *,
    (sum(rentals) OVER in_order)::BIGINT AS running_rentals,
    lag(rentals, 12) OVER in_order AS year_ago_rentals,
    (rentals - year_ago_rentals) / nullif(year_ago_rentals, 0) AS growth
FROM months
WINDOW in_order AS (PARTITION BY sk_store ORDER BY month_start)
