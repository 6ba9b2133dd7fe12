-- uses: fact_rental
SELECT
    level, period, sum(count_rentals)::BIGINT AS rentals,
    count(DISTINCT sk_customer) AS customers, count(DISTINCT sk_film) AS films
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'quarter', 'year', 'total']) AS level,
        unnest([
            strftime(sk_date, '%Y-%m-%d'), strftime(sk_date, '%Y-%m'),
            strftime(sk_date, '%Y-Q') || quarter(sk_date), strftime(sk_date, '%Y'), 'all'
        ]) AS period
    FROM fact_rental
)
GROUP BY ALL
