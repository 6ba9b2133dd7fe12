-- uses: dim_store
SELECT
    sk_store,
    left(name, 100) AS name,
    left(address, 100) AS address,
    left(city, 100) AS city,
    left(state, 100) AS state,
    left(country, 100) AS country
FROM (SELECT *, count(*) OVER (PARTITION BY sk_store) AS holders FROM dim_store)
WHERE holders = 1
  AND length(rtrim(name, ' ')) <= 100
  AND length(rtrim(address, ' ')) <= 100
  AND length(rtrim(city, ' ')) <= 100
  AND length(rtrim(state, ' ')) <= 100
  AND length(rtrim(country, ' ')) <= 100
