-- Rows and distinct raw venue names per UTC month (exact; the job may differ within 5%).
select date_trunc('month', extracted_at)::date as month, count(*) as rows, count(distinct exchange_name) as distinct_names
from crypto_quotes_raw group by 1
