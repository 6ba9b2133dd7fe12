-- uses: dim_staff
SELECT
    sk_staff,
    left(name, 100) AS name,
    left(email, 100) AS email
FROM (SELECT *, count(*) OVER (PARTITION BY sk_staff) AS holders FROM dim_staff)
WHERE holders = 1
  AND length(rtrim(name, ' ')) <= 100
  AND length(rtrim(email, ' ')) <= 100
