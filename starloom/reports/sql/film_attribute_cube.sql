-- uses: fact_rental
SELECT
    grouping(rating_code, language, release_year)::INT AS rolled_up,
    rating_code, language, release_year,
    sum(count_rentals)::BIGINT AS rentals,
    count(DISTINCT sk_film) AS films,
    sum(count_rentals::DOUBLE * film_duration)
        / nullif(sum(count_rentals) FILTER (film_duration IS NOT NULL), 0) AS mean_duration
FROM fact_rental
JOIN dim_film USING (sk_film)
GROUP BY CUBE (rating_code, language, release_year)
HAVING count(*) > 0
