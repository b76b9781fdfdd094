SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder,
       regexp_extract(file_path, '(?:^|/)(tweets_raw_|stock_data_)[^/]*$', 1) AS prefix,
       file_path, modified_at, count(*) OVER (PARTITION BY folder, prefix) AS candidates
FROM raw_files
WHERE prefix <> ''
QUALIFY row_number() OVER (PARTITION BY folder, prefix ORDER BY modified_at DESC, file_path DESC) = 1
