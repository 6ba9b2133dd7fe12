-- uses: calendar_days
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN rentals < baseline / 2 THEN 'low'
        WHEN rentals > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM (
    SELECT
        today.sk_date, today.rentals,
        if(count(earlier.rentals) >= 4, median(earlier.rentals), NULL) AS baseline
    FROM calendar_days AS today
    LEFT JOIN calendar_days AS earlier
        ON earlier.sk_date BETWEEN today.sk_date - 56 AND today.sk_date - 7
        AND (today.sk_date - earlier.sk_date) % 7 = 0
    GROUP BY ALL
)
