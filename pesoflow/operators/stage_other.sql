-- Staged savings, tourist and informal quotes: labelled, zero-filled, UTC-day means.
select case exchange_name when 'ahorro' then 'Saving' when 'tarjeta' then 'Tourist' when 'blue' then 'Black' else exchange_name end as exchange_name,
       case exchange_name when 'ahorro' then 'Exchange rate at which Argentine citizens can buy a limited amount of US dollars for personal savings.' when 'tarjeta' then 'Exchange rate used for credit card purchases in foreign currency.' when 'blue' then 'Parallel market for buying and selling US dollars in Argentina, also known as the "informal dollar" or "black market dollar".' else exchange_name end as indicator_description,
       'Criptoya - USD' as source_reference,
       coalesce(total_bid_price, 0) as total_bid_price,
       coalesce(total_ask_price, 0) as total_ask_price,
       avg(coalesce(total_bid_price, 0)) over (partition by cast(extracted_at as date)) as avg_total_bid_price,
       avg(coalesce(total_ask_price, 0)) over (partition by cast(extracted_at as date)) as avg_total_ask_price,
       ((updated_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as updated_ars_at,
       ((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as extracted_ars_at
from other_quotes_raw
