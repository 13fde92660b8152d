-- Raw crypto rows with their UTC extraction date (the partition column).
select *, cast(extracted_at as date) as extracted_date from crypto_quotes_raw
