-- uses: dim_date
SELECT * FROM dim_date WHERE sk_date IS NOT NULL
