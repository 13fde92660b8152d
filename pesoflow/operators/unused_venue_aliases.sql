-- Lookup rows that no raw venue name matches.
select exchange_name_original, exchange_name_new
from venue_aliases a
where not exists (select 1 from crypto_quotes_raw r where lower(r.exchange_name) = a.exchange_name_original)
