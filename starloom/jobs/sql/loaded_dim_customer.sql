-- uses: dim_customer
SELECT
    sk_customer,
    left(name, 100) AS name,
    left(email, 100) AS email
FROM (SELECT *, count(*) OVER (PARTITION BY sk_customer) AS holders FROM dim_customer)
WHERE holders = 1
  AND length(rtrim(name, ' ')) <= 100
  AND length(rtrim(email, ' ')) <= 100
