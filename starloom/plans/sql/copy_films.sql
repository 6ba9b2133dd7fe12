-- uses: dim_film
SELECT inventory_id, sk_film FROM inventory JOIN dim_film ON sk_film = film_id
