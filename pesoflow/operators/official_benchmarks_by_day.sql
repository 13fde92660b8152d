-- Official retail and wholesale benchmarks per local extraction date.
select cast(((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as date) as local_date, count(*) as rows,
       coalesce(avg(case when indicator_id = 4 then coalesce(total_bid_price, 0) end), 0) as official_retailer_dollar,
       coalesce(avg(case when indicator_id = 5 then coalesce(total_bid_price, 0) end), 0) as official_wholesale_dollar
from indicators_raw where indicator_id in (4, 5) group by 1
