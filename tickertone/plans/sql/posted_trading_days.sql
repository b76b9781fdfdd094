-- uses: posted_days
SELECT * FROM posted_days WHERE close IS NOT NULL
