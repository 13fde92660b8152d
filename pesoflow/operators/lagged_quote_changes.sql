-- Previous value and relative change of each instrument's bid and gaps (alert thresholds 0.05).
with kept as (
    select *, case when (official_wholesale_dollar) = 0 then null else (total_bid_price) / (official_wholesale_dollar) - 1 end as gw, case when (avg_mep_dollar) = 0 then null else (total_bid_price) / (avg_mep_dollar) - 1 end as gm
    from quote_history where source_reference is not null and source_reference <> 'BCRA'
),
l as (
    select *, lag(total_bid_price) over w as bl, lag(gw) over w as gwl, lag(gm) over w as gml
    from kept
    window w as (partition by source_reference, exchange_name
                 order by extracted_ars_at asc nulls first, updated_ars_at asc nulls first, exchange_rate_token asc nulls first)
)
select exchange_rate_token, source_reference, exchange_name, extracted_ars_at,
       bl as total_bid_price_lagged, gwl as gap_over_official_wholesale_exchange_rate_lagged,
       gml as gap_over_mep_exchange_rate_lagged,
       case when (bl) = 0 then null else (total_bid_price) / (bl) - 1 end as change_total_bid_price,
       case when (gwl) = 0 then null else (gw) / (gwl) - 1 end as change_gap_over_official_wholesale_exchange_rate,
       case when (gml) = 0 then null else (gm) / (gml) - 1 end as change_gap_over_mep_exchange_rate,
       case when (bl) = 0 then null else (total_bid_price) / (bl) - 1 end > 0.05 as is_high_change_total_bid_price,
       case when (gwl) = 0 then null else (gw) / (gwl) - 1 end > 0.05 as is_high_change_gap_over_official_wholesale_exchange_rate,
       case when (gml) = 0 then null else (gm) / (gml) - 1 end > 0.05 as is_high_change_gap_over_mep_exchange_rate
from l
