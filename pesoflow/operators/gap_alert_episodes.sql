-- Gaps and islands over each instrument's whole history.
with gaps as (
  select 'is_high_official_gap' as alert, source_reference, exchange_name, extracted_ars_at,
    total_bid_price / nullif(official_wholesale_dollar, 0) - 1 as gap, 0.45 as threshold
  from quote_history where source_reference <> 'BCRA'
  union all
  select 'is_high_mep_gap', source_reference, exchange_name, extracted_ars_at,
    total_bid_price / nullif(avg_mep_dollar, 0) - 1, 0.03
  from quote_history where source_reference <> 'BCRA'
), polls as (
  select alert, source_reference, exchange_name, extracted_ars_at, max(gap) as gap, max(gap) > max(threshold) as high
  from gaps where gap is not null group by all
), numbered as (
  select *, lead(extracted_ars_at) over w as next_at, count(*) filter (not high) over w as breaks
  from polls window w as (partition by alert, source_reference, exchange_name order by extracted_ars_at)
)
select alert, source_reference, exchange_name, min(extracted_ars_at) as started_ars_at,
  max(extracted_ars_at) as last_ars_at, max_by(struct_pack(t := next_at), extracted_ars_at).t as ended_ars_at,
  count(*) as polls, max(gap) as max_gap
from numbered where high group by alert, source_reference, exchange_name, breaks
