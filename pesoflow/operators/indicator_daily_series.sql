-- Last polled value of each indicator per UTC value date, with the day's poll count.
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
