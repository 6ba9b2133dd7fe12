-- uses: calendar_days
SELECT
    sk_date,
    strftime(sk_date, '%Y%m%d')::INT AS date_key,
    quarter(sk_date)::INT AS quarter_name,
    year(sk_date)::INT AS year,
    month(sk_date)::INT AS month,
    day(sk_date)::INT AS day,
    rentals > 0 AS has_rentals
FROM calendar_days
