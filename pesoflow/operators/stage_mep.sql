-- Staged bond-implied quotes: zero-filled bid, UTC-day mean, local times.
select mep_name as exchange_name,
       'The MEP dollar arises from the buying and selling of bonds and stocks that are traded in the local and foreign markets.' as indicator_description,
       'Criptoya - MEP' as source_reference,
       coalesce(total_bid_price, 0) as total_bid_price,
       avg(coalesce(total_bid_price, 0)) over (partition by cast(extracted_at as date)) as avg_total_bid_price,
       ((updated_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as updated_ars_at,
       ((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as extracted_ars_at
from mep_quotes_raw
