-- Day-over-day change of each indicator on its clean daily series.
with s as (
with r as (
    select *, cast(updated_at as date) as value_date,
           row_number() over (partition by indicator_id, cast(updated_at as date)
               order by extracted_at desc nulls last, total_bid_price desc nulls last,
                        indicator_description desc nulls last, cd_serie desc nulls last) as rn,
           count(*) over (partition by indicator_id, cast(updated_at as date)) as polls
    from indicators_raw where updated_at is not null
)
select indicator_id, value_date, cd_serie, indicator_description, total_bid_price, extracted_at, polls
from r where rn = 1
),
l as (
    select *, lag(total_bid_price) over w as previous_value, lag(value_date) over w as pd
    from s window w as (partition by indicator_id order by value_date)
)
select indicator_id, value_date, total_bid_price, previous_value,
       total_bid_price - previous_value as change,
       case when previous_value = 0 then null else total_bid_price / previous_value - 1 end as rel_change,
       cast(date_diff('day', pd, value_date) as integer) as gap_days
from l
