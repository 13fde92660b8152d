-- Crypto quotes older than 30 minutes when polled, or without update time.
select exchange_name, updated_at, extracted_at, date_diff('second', updated_at, extracted_at) as age_seconds
from crypto_quotes_raw
where updated_at is null or updated_at < extracted_at - interval 1800 second
