-- Raw crypto rows flattened from accepted 'usdt' snapshots: one row per snapshot id (its
-- earliest-landed copy) and venue key, the last occurrence of a repeated key winning.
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
