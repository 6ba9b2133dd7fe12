SELECT DISTINCT
    rental_date::DATE AS sk_date,
    quarter(rental_date)::INT AS quarter_name,
    year(rental_date)::INT AS year,
    month(rental_date)::INT AS month,
    day(rental_date)::INT AS day
FROM rentals
