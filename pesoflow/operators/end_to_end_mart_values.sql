-- Mart values (every column but the row token) of the end-to-end run: snapshots flattened
-- into raw tables, history rebuilt at the local midnight after the newest snapshot, mart.
with crypto_quotes_raw as (
select exchange_name, ask_price, total_ask_price, bid_price, total_bid_price, updated_at, extracted_at from (
with v as (
    select *, case when json_valid(payload) then payload end as j
    from snapshots where api_name = 'usdt'
),
first as (
    select snapshot_id,
           arg_min(j, (landed_at, payload)) as j,
           arg_min(extracted_at, (landed_at, payload)) as extracted_at
    from v group by 1
),
ok as (
    select * from first
    where j is not null and json_type(j) = 'OBJECT'
      and coalesce((select bool_and(e.type = 'OBJECT') from json_each(j) e), true)
),
entries as (
    select ok.snapshot_id, ok.extracted_at, e.key, e.value, e.id
    from ok, json_each(ok.j) e
),
last as (
    select * from entries
    qualify row_number() over (partition by snapshot_id, key order by id desc) = 1
)
select snapshot_id,
       key as exchange_name,
       try_cast(json_extract(value, '$.ask') as double) as ask_price,
       try_cast(json_extract(value, '$.totalAsk') as double) as total_ask_price,
       try_cast(json_extract(value, '$.bid') as double) as bid_price,
       try_cast(json_extract(value, '$.totalBid') as double) as total_bid_price,
       make_timestamp(try_cast(json_extract(value, '$.time') as bigint) * 1000000) as updated_at,
       extracted_at
from last
)
),
mep_quotes_raw as (
select mep_name, total_bid_price, updated_at, extracted_at from (
with v as (
    select *, case when json_valid(payload) then payload end as j
    from snapshots where api_name = 'usd'
),
first as (
    select snapshot_id,
           arg_min(j, (landed_at, payload)) as j,
           arg_min(extracted_at, (landed_at, payload)) as extracted_at
    from v group by 1
),
ok as (
    select * from first
    where j is not null and json_type(j) = 'OBJECT'
      and coalesce(json_type(j, '$.mep.al30.ci') = 'OBJECT', false)
      and coalesce(json_type(j, '$.mep.gd30.ci') = 'OBJECT', false)
      and coalesce(json_type(j, '$.mep.al30."24hs"') = 'OBJECT', false)
      and coalesce(json_type(j, '$.mep.gd30."24hs"') = 'OBJECT', false)
),
paths as (
    select * from (values ('mep al30 ci', '$.mep.al30.ci'), ('mep gd30 ci', '$.mep.gd30.ci'),
                          ('mep al30 24 hs', '$.mep.al30."24hs"'), ('mep gd30 24 hs', '$.mep.gd30."24hs"')) t(mep_name, path)
),
q as (
    select ok.snapshot_id, p.mep_name, ok.extracted_at,
           case p.path when '$.mep.al30.ci' then json_extract(ok.j, '$.mep.al30.ci')
                       when '$.mep.gd30.ci' then json_extract(ok.j, '$.mep.gd30.ci')
                       when '$.mep.al30."24hs"' then json_extract(ok.j, '$.mep.al30."24hs"')
                       else json_extract(ok.j, '$.mep.gd30."24hs"') end as quote
    from ok, paths p
)
select snapshot_id, mep_name,
       try_cast(json_extract(quote, '$.price') as double) as total_bid_price,
       make_timestamp(try_cast(json_extract(quote, '$.timestamp') as bigint) * 1000000) as updated_at,
       extracted_at
from q
)
),
other_quotes_raw as (
select exchange_name, total_ask_price, total_bid_price, updated_at, extracted_at from (
with v as (
    select *, case when json_valid(payload) then payload end as j
    from snapshots where api_name = 'usd'
),
first as (
    select snapshot_id,
           arg_min(j, (landed_at, payload)) as j,
           arg_min(extracted_at, (landed_at, payload)) as extracted_at
    from v group by 1
),
ok as (
    select * from first
    where j is not null and json_type(j) = 'OBJECT'
      and coalesce(json_type(j, '$.ahorro') = 'OBJECT', false)
      and coalesce(json_type(j, '$.tarjeta') = 'OBJECT', false)
      and coalesce(json_type(j, '$.blue') = 'OBJECT', false)
),
q as (
    select snapshot_id, extracted_at, 'ahorro' as exchange_name, json_extract(j, '$.ahorro') as quote from ok
    union all select snapshot_id, extracted_at, 'tarjeta', json_extract(j, '$.tarjeta') from ok
    union all select snapshot_id, extracted_at, 'blue', json_extract(j, '$.blue') from ok
)
select snapshot_id, exchange_name,
       coalesce(try_cast(json_extract(quote, '$.ask') as double), try_cast(json_extract(quote, '$.price') as double), 0) as total_ask_price,
       coalesce(try_cast(json_extract(quote, '$.bid') as double), try_cast(json_extract(quote, '$.price') as double), 0) as total_bid_price,
       make_timestamp(try_cast(json_extract(quote, '$.timestamp') as bigint) * 1000000) as updated_at,
       extracted_at
from q
)
),
indicators_raw as (
select indicator_id, cd_serie, indicator_description, total_bid_price, updated_at, extracted_at from (
with v as (
    select *, case when json_valid(payload) then payload end as j
    from snapshots where api_name = 'bcra'
),
first as (
    select snapshot_id,
           arg_min(j, (landed_at, payload)) as j,
           arg_min(extracted_at, (landed_at, payload)) as extracted_at
    from v group by 1
),
ok as (
    select * from first
    where j is not null and json_type(j) = 'OBJECT'
      and coalesce(json_type(j, '$.results') = 'ARRAY', false)
      and coalesce(json_array_length(j, '$.results') > 0, false)
      and coalesce((select bool_and(e.type = 'OBJECT') from json_each(j, '$.results') e), false)
),
elems as (
    select ok.snapshot_id, ok.extracted_at, e.value, row_number() over (partition by ok.snapshot_id order by e.id) - 1 as element_index
    from ok, json_each(ok.j, '$.results') e
)
select snapshot_id, cast(element_index as integer) as element_index,
       try_cast(json_extract(value, '$.idVariable') as bigint) as indicator_id,
       json_extract_string(value, '$.cdSerie') as cd_serie,
       json_extract_string(value, '$.descripcion') as indicator_description,
       try_cast(json_extract(value, '$.valor') as double) as total_bid_price,
       try_cast(json_extract_string(value, '$.fecha') as timestamp) as updated_at,
       extracted_at
from elems
)
),
v as (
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
    from (select max(extracted_at) as m from snapshots) t
),
z as (
    select exchange_name, indicator_description, source_reference,
           coalesce(bid_price, 0) as bid_price, coalesce(total_bid_price, 0) as total_bid_price,
           coalesce(ask_price, 0) as ask_price, coalesce(total_ask_price, 0) as total_ask_price,
           coalesce(avg_total_bid_price, 0) as avg_total_bid_price, coalesce(avg_total_ask_price, 0) as avg_total_ask_price,
           updated_ars_at, extracted_ars_at, p.processed_ars_at
    from s, p
),
b as (
    select cast(extracted_ars_at as date) as d,
           avg(case when exchange_name = 'Official Retailer Dollar' then total_bid_price end) as r,
           avg(case when exchange_name = 'Official Wholesale Dollar' then total_bid_price end) as w,
           avg(case when exchange_name like 'mep%' then avg_total_bid_price end) as m
    from z group by 1
)
select x.exchange_name, x.indicator_description, x.source_reference, x.bid_price, x.total_bid_price,
       x.ask_price, x.total_ask_price, x.avg_total_bid_price, x.avg_total_ask_price,
       coalesce(b.r, 0) as official_retailer_dollar, coalesce(b.w, 0) as official_wholesale_dollar,
       coalesce(b.m, 0) as avg_mep_dollar, x.updated_ars_at, x.extracted_ars_at, x.processed_ars_at
from z x join b on cast(x.extracted_ars_at as date) = b.d

),
hist as (select * from v),
kept as (
    select * from hist where source_reference is not null and source_reference <> 'BCRA'
),
best as (
    select processed_ars_at,
           max(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_bid_price end) as max_total_bid_price,
           min(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_ask_price end) as min_total_ask_price
    from kept group by 1
),
j as (
    select k.*, b.max_total_bid_price, b.min_total_ask_price,
           case when (official_retailer_dollar) = 0 then null else (total_bid_price) / (official_retailer_dollar) - 1 end as g_retail,
           case when (official_wholesale_dollar) = 0 then null else (total_bid_price) / (official_wholesale_dollar) - 1 end as g_wholesale,
           case when (avg_mep_dollar) = 0 then null else (total_bid_price) / (avg_mep_dollar) - 1 end as g_mep,
           case when (b.min_total_ask_price) = 0 then null else (b.max_total_bid_price) / (b.min_total_ask_price) - 1 end as arb
    from kept k join best b on k.processed_ars_at = b.processed_ars_at
),
mart as (
    select exchange_name, indicator_description, source_reference,
           bid_price, ask_price, total_bid_price, total_ask_price, avg_total_bid_price, avg_total_ask_price,
           max_total_bid_price, min_total_ask_price,
           official_retailer_dollar, official_wholesale_dollar, avg_mep_dollar,
           g_retail as gap_over_official_retailer_exchange_rate,
           g_wholesale as gap_over_official_wholesale_exchange_rate,
           g_mep as gap_over_mep_exchange_rate,
           case when (total_bid_price) = 0 then null else (total_ask_price) / (total_bid_price) - 1 end as spread,
           arb as arbitrage_ratio,
           exchange_name like '%P2P%' as is_p2p_exchange,
           exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') as is_top_cripto_exchanges,
           g_mep > 0.03 as is_high_mep_gap,
           arb > 0.01 as is_arbitrage_opportunity,
           g_wholesale > 0.45 as is_high_official_gap,
           updated_ars_at, extracted_ars_at, processed_ars_at
    from j
)
select * from mart