WITH visits AS (
    SELECT
        customer_id, rental_date,
        date_trunc('month', min(rental_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM rentals
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, rental_date::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
