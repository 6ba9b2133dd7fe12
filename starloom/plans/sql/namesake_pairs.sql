-- uses: dim_staff, dim_store
SELECT sk_staff, sk_store FROM dim_staff JOIN dim_store ON dim_staff.name IS NOT DISTINCT FROM dim_store.name
