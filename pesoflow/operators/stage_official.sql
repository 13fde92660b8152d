-- Staged official rates: indicators 4 and 5 only, zero-filled, UTC-day mean over both.
select case indicator_id when 4 then 'Official Retailer Dollar' when 5 then 'Official Wholesale Dollar' end as exchange_name,
       indicator_description,
       'BCRA' as source_reference,
       coalesce(total_bid_price, 0) as total_bid_price,
       avg(coalesce(total_bid_price, 0)) over (partition by cast(extracted_at as date)) as avg_total_bid_price,
       ((updated_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as updated_ars_at,
       ((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as extracted_ars_at
from indicators_raw
where indicator_id in (4, 5)
