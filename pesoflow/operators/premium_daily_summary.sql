-- Daily premium of each free-market instrument over the wholesale and MEP dollars.
with kept as (
    select *, case when (official_wholesale_dollar) = 0 then null else (total_bid_price) / (official_wholesale_dollar) - 1 end as gw, case when (avg_mep_dollar) = 0 then null else (total_bid_price) / (avg_mep_dollar) - 1 end as gm
    from quote_history where source_reference is not null and source_reference <> 'BCRA'
)
select cast(extracted_ars_at as date) as local_date, source_reference, exchange_name, count(*) as rows,
       avg(total_bid_price) as avg_total_bid_price, avg(gw) as avg_gap_over_wholesale,
       max(gw) as max_gap_over_wholesale, avg(gm) as avg_gap_over_mep
from kept group by 1, 2, 3
