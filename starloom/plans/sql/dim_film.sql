SELECT
    film_id AS sk_film, rating AS rating_code, length AS film_duration, rental_duration,
    name AS language, release_year, title
FROM films
JOIN languages USING (language_id)
