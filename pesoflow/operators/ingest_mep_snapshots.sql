-- Four bond-implied rows per accepted 'usd' snapshot (its earliest-landed copy).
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
