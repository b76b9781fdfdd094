-- uses: combined_corpora
SELECT source, label, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM combined_corpora
GROUP BY source, label
