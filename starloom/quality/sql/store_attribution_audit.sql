-- uses: fact_rental, fact_rental_by_copy_store
SELECT *, by_name - by_copy AS difference, by_name / nullif(by_copy, 0) AS ratio
FROM (
    SELECT
        store_id,
        (SELECT coalesce(sum(count_rentals), 0)::BIGINT FROM fact_rental WHERE sk_store = store_id),
        (SELECT coalesce(sum(count_rentals), 0)::BIGINT FROM fact_rental_by_copy_store WHERE sk_store = store_id)
    FROM stores
) AS totals (sk_store, by_name, by_copy)
