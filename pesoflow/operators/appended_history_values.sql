-- Values of the rows an incremental run appends to the stored history (every column but the row token).
with s as (
with c as (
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
), m as (
select mep_name as exchange_name,
       'The MEP dollar arises from the buying and selling of bonds and stocks that are traded in the local and foreign markets.' as indicator_description,
       'Criptoya - MEP' as source_reference,
       coalesce(total_bid_price, 0) as total_bid_price,
       avg(coalesce(total_bid_price, 0)) over (partition by cast(extracted_at as date)) as avg_total_bid_price,
       ((updated_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as updated_ars_at,
       ((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as extracted_ars_at
from mep_quotes_raw
), o as (
select case indicator_id when 4 then 'Official Retailer Dollar' when 5 then 'Official Wholesale Dollar' end as exchange_name,
       indicator_description,
       'BCRA' as source_reference,
       coalesce(total_bid_price, 0) as total_bid_price,
       avg(coalesce(total_bid_price, 0)) over (partition by cast(extracted_at as date)) as avg_total_bid_price,
       ((updated_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as updated_ars_at,
       ((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as extracted_ars_at
from indicators_raw
where indicator_id in (4, 5)
), t as (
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
)
select exchange_name, indicator_description, source_reference, ask_price, total_ask_price, bid_price, total_bid_price,
       avg_total_bid_price, avg_total_ask_price, updated_ars_at, extracted_ars_at from c
union all
select exchange_name, indicator_description, source_reference, null, null, null, total_bid_price,
       avg_total_bid_price, null, updated_ars_at, extracted_ars_at from m
union all
select exchange_name, indicator_description, source_reference, null, null, null, total_bid_price,
       avg_total_bid_price, null, updated_ars_at, extracted_ars_at from o
union all
select exchange_name, indicator_description, source_reference, null, total_ask_price, null, total_bid_price,
       avg_total_bid_price, avg_total_ask_price, updated_ars_at, extracted_ars_at from t

),
p as (
    select cast(cast(max(((m) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires') as date) + interval 1 day as timestamp) as processed_ars_at
    from (select max(extracted_at) as m from crypto_quotes_raw
          union all select max(extracted_at) from mep_quotes_raw
          union all select max(extracted_at) from other_quotes_raw
          union all select max(extracted_at) from indicators_raw) t
),
z as (
    select exchange_name, indicator_description, source_reference,
           coalesce(bid_price, 0) as bid_price, coalesce(total_bid_price, 0) as total_bid_price,
           coalesce(ask_price, 0) as ask_price, coalesce(total_ask_price, 0) as total_ask_price,
           coalesce(avg_total_bid_price, 0) as avg_total_bid_price, coalesce(avg_total_ask_price, 0) as avg_total_ask_price,
           updated_ars_at, extracted_ars_at, p.processed_ars_at
    from s, p
),
a as (select * from z where extracted_ars_at > (select max(extracted_ars_at) from quote_history)),
b as (
    select cast(extracted_ars_at as date) as d,
           avg(case when exchange_name = 'Official Retailer Dollar' then total_bid_price end) as r,
           avg(case when exchange_name = 'Official Wholesale Dollar' then total_bid_price end) as w,
           avg(case when exchange_name like 'mep%' then avg_total_bid_price end) as m
    from a group by 1
)
select x.exchange_name, x.indicator_description, x.source_reference, x.bid_price, x.total_bid_price,
       x.ask_price, x.total_ask_price, x.avg_total_bid_price, x.avg_total_ask_price,
       coalesce(b.r, 0) as official_retailer_dollar, coalesce(b.w, 0) as official_wholesale_dollar,
       coalesce(b.m, 0) as avg_mep_dollar, x.updated_ars_at, x.extracted_ars_at, x.processed_ars_at
from a x join b on cast(x.extracted_ars_at as date) = b.d
