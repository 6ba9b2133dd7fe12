SELECT sk_date, coalesce(rentals, 0) AS rentals
FROM (
    SELECT unnest(generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY))::DATE AS sk_date
    FROM rentals
)
LEFT JOIN (SELECT rental_date::DATE AS sk_date, count(*) AS rentals FROM rentals GROUP BY 1) USING (sk_date)
