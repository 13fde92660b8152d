-- Raw venue names that match no lookup key.
select exchange_name, count(*) as rows, min(extracted_at) as first_extracted_at, max(extracted_at) as last_extracted_at
from crypto_quotes_raw r
where not exists (select 1 from venue_aliases a where a.exchange_name_original = lower(r.exchange_name))
group by exchange_name
