-- uses: dim_film
SELECT
    sk_film,
    left(rating_code, 100) AS rating_code,
    film_duration,
    rental_duration,
    left(language, 100) AS language,
    release_year,
    left(title, 255) AS title
FROM (SELECT *, count(*) OVER (PARTITION BY sk_film) AS holders FROM dim_film)
WHERE holders = 1
  AND length(rtrim(rating_code, ' ')) <= 100
  AND film_duration IS NOT NULL
  AND rental_duration IS NOT NULL
  AND length(rtrim(language, ' ')) <= 100
  AND release_year IS NOT NULL
  AND length(rtrim(title, ' ')) <= 255
