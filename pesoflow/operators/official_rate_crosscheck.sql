-- Mean official rates per local date from the central bank and from the dollar payloads.
with bank as (
  select cast(extracted_at - interval 3 hour as date) as local_date,
    avg(total_bid_price) filter (where indicator_id = 4) as bank_retail,
    avg(total_bid_price) filter (where indicator_id = 5) as bank_wholesale
  from indicators_raw where indicator_id in (4, 5) and total_bid_price is not null group by all
), first_copies as (
  select arg_min({'p': payload, 'at': extracted_at}, landed_at) as s from snapshots where api_name = 'usd' group by snapshot_id
), prices as (
  select cast(s.at - interval 3 hour as date) as local_date,
    case when json_type(s.p, '$.oficial.price') in ('DOUBLE', 'UBIGINT', 'BIGINT') then cast(s.p -> '$.oficial.price' as double) end as retail,
    case when json_type(s.p, '$.mayorista.price') in ('DOUBLE', 'UBIGINT', 'BIGINT') then cast(s.p -> '$.mayorista.price' as double) end as wholesale
  from first_copies where json_valid(s.p)
), payloads as (
  select local_date, avg(retail) as payload_retail, avg(wholesale) as payload_wholesale
  from prices where retail is not null or wholesale is not null group by all
)
select coalesce(b.local_date, p.local_date) as local_date, bank_retail, payload_retail,
  bank_retail / nullif(payload_retail, 0) - 1 as retail_gap, bank_wholesale, payload_wholesale,
  bank_wholesale / nullif(payload_wholesale, 0) - 1 as wholesale_gap
from bank b full join payloads p on b.local_date = p.local_date
