-- Per mapped venue: rows, quoted, missing, crossed quotes and mean fee-inclusive spread.
with m as (
    select case when a.exchange_name_original is not null then case when a.exchange_name_new is null or a.exchange_name_new in ('null', 'none') then null else a.exchange_name_new end else r.exchange_name end as mapped_name, r.*
    from crypto_quotes_raw r left join venue_aliases a on lower(r.exchange_name) = a.exchange_name_original
)
select mapped_name, count(*) as rows,
       count(*) filter (where total_ask_price is not null and total_bid_price is not null and total_bid_price > 0) as quoted,
       count(*) filter (where total_ask_price is null or total_bid_price is null) as missing,
       count(*) filter (where total_ask_price is not null and total_bid_price is not null and total_bid_price > 0
                        and total_ask_price < total_bid_price) as crossed,
       avg(case when total_ask_price is not null and total_bid_price is not null and total_bid_price > 0
                then total_ask_price / total_bid_price - 1 end) as avg_spread
from m group by 1
