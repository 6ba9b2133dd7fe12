-- uses: fact_rental
WITH traced AS (
    SELECT
        rental_date::DATE AS sk_date,
        CASE
            WHEN customer_id IS NOT NULL AND inventory_id IN (SELECT inventory_id FROM copy_films)
            THEN (SELECT count(*) FROM namesake_pairs WHERE sk_staff = staff_id)
            ELSE 0
        END AS times
    FROM rentals
    WHERE rental_id IS NOT NULL AND rental_date IS NOT NULL
)
SELECT
    sk_date,
    count(*) AS source_rows,
    count(*) FILTER (times = 0) AS lost_rows,
    sum(greatest(times - 1, 0))::BIGINT AS extra_counts,
    coalesce(any_value(total), 0)::BIGINT AS fact_rentals
FROM traced
LEFT JOIN (SELECT sk_date, sum(count_rentals) AS total FROM fact_rental GROUP BY 1) USING (sk_date)
GROUP BY sk_date
