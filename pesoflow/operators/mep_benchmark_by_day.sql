-- MEP benchmark per local date: row-weighted mean of the UTC-day means.
with u as (
    select extracted_at, avg(coalesce(total_bid_price, 0)) over (partition by cast(extracted_at as date)) as u
    from mep_quotes_raw
)
select cast(((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as date) as local_date, count(*) as rows, avg(u) as avg_mep_dollar
from u group by 1
