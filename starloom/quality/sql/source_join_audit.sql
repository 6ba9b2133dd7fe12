WITH links (table_name, column_name, null_rows, parents_per_row) AS (
    SELECT 'rentals', 'inventory_id', count(*) - count(inventory_id),
        list((SELECT count(*) FROM inventory AS parent WHERE parent.inventory_id = rentals.inventory_id))
    FROM rentals
    UNION ALL
    SELECT 'rentals', 'staff_id', count(*) - count(staff_id),
        list((SELECT count(*) FROM staff AS parent WHERE parent.staff_id = rentals.staff_id))
    FROM rentals
    UNION ALL
    SELECT 'rentals', 'customer_id', count(*) - count(customer_id),
        list((SELECT count(*) FROM renters AS parent WHERE parent.customer_id = rentals.customer_id))
    FROM rentals
    UNION ALL
    SELECT 'inventory', 'film_id', count(*) - count(film_id),
        list((SELECT count(*) FROM films AS parent WHERE parent.film_id = inventory.film_id))
    FROM inventory
    UNION ALL
    SELECT 'inventory', 'store_id', count(*) - count(store_id),
        list((SELECT count(*) FROM stores AS parent WHERE parent.store_id = inventory.store_id))
    FROM inventory
    UNION ALL
    SELECT 'films', 'language_id', count(*) - count(language_id),
        list((SELECT count(*) FROM languages AS parent WHERE parent.language_id = films.language_id))
    FROM films
    UNION ALL
    SELECT 'stores', 'manager_staff_id', count(*) - count(manager_staff_id),
        list((SELECT count(*) FROM staff AS parent WHERE parent.staff_id = stores.manager_staff_id))
    FROM stores
    UNION ALL
    SELECT 'stores', 'address_id', count(*) - count(address_id),
        list((SELECT count(*) FROM addresses AS parent WHERE parent.address_id = stores.address_id))
    FROM stores
    UNION ALL
    SELECT 'renters', 'address_id', count(*) - count(address_id),
        list((SELECT count(*) FROM addresses AS parent WHERE parent.address_id = renters.address_id))
    FROM renters
    UNION ALL
    SELECT 'addresses', 'city_id', count(*) - count(city_id),
        list((SELECT count(*) FROM cities AS parent WHERE parent.city_id = addresses.city_id))
    FROM addresses
    UNION ALL
    SELECT 'cities', 'country_id', count(*) - count(country_id),
        list((SELECT count(*) FROM countries AS parent WHERE parent.country_id = cities.country_id))
    FROM cities
)
SELECT
    table_name,
    column_name,
    null_rows,
    len([n FOR n IN parents IF n = 0]) - null_rows AS unmatched_rows,
    len([n FOR n IN parents IF n = 1]) AS single_rows,
    len([n FOR n IN parents IF n > 1]) AS multiplied_rows,
    coalesce(list_sum(parents), 0)::BIGINT AS matched_pairs
FROM (SELECT *, coalesce(parents_per_row, []) AS parents FROM links)
