-- Staged crypto quotes: mapped venue names, zero-filled prices, UTC-day means, local times.
with mapped as (
    select case when a.exchange_name_original is not null then case when a.exchange_name_new is null or a.exchange_name_new in ('null', 'none') then null else a.exchange_name_new end else r.exchange_name end as mapped_name, r.*
    from crypto_quotes_raw r
    left join venue_aliases a on lower(r.exchange_name) = a.exchange_name_original
),
z as (
    select mapped_name,
           coalesce(ask_price, 0) as ask_price, coalesce(total_ask_price, 0) as total_ask_price,
           coalesce(bid_price, 0) as bid_price, coalesce(total_bid_price, 0) as total_bid_price,
           updated_at, extracted_at
    from mapped
)
select mapped_name as exchange_name,
       'Cripto Exchange Rate (USDT / ARS)' as indicator_description,
       'Criptoya - Cripto' as source_reference,
       ask_price, total_ask_price, bid_price, total_bid_price,
       avg(total_bid_price) over (partition by cast(extracted_at as date)) as avg_total_bid_price,
       avg(total_ask_price) over (partition by cast(extracted_at as date)) as avg_total_ask_price,
       ((updated_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as updated_ars_at,
       ((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as extracted_ars_at
from z
