-- Stored rows whose benchmarks differ from a rebuild over all stored rows of their local date.
with r as (
    select cast(extracted_ars_at as date) as local_date,
           coalesce(avg(case when exchange_name = 'Official Retailer Dollar' then total_bid_price end), 0) as restated_retailer,
           coalesce(avg(case when exchange_name = 'Official Wholesale Dollar' then total_bid_price end), 0) as restated_wholesale,
           coalesce(avg(case when exchange_name like 'mep%' then avg_total_bid_price end), 0) as restated_mep
    from quote_history group by 1
)
select h.exchange_rate_token, r.local_date, h.official_retailer_dollar, h.official_wholesale_dollar, h.avg_mep_dollar,
       r.restated_retailer, r.restated_wholesale, r.restated_mep
from quote_history h join r on cast(h.extracted_ars_at as date) = r.local_date
where abs(h.official_retailer_dollar - r.restated_retailer) > 1e-9 * greatest(abs(h.official_retailer_dollar), abs(r.restated_retailer))
   or abs(h.official_wholesale_dollar - r.restated_wholesale) > 1e-9 * greatest(abs(h.official_wholesale_dollar), abs(r.restated_wholesale))
   or abs(h.avg_mep_dollar - r.restated_mep) > 1e-9 * greatest(abs(h.avg_mep_dollar), abs(r.restated_mep))
