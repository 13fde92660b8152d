-- Savings, tourist and informal rows per accepted 'usd' snapshot (its earliest-landed copy);
-- a missing side takes the single price, then 0.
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
