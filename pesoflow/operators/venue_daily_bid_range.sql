-- Per local date and mapped venue: rows, opening, closing, lowest and highest total bid.
with m as (
    select case when a.exchange_name_original is not null then case when a.exchange_name_new is null or a.exchange_name_new in ('null', 'none') then null else a.exchange_name_new end else r.exchange_name end as mapped_name, r.*
    from crypto_quotes_raw r left join venue_aliases a on lower(r.exchange_name) = a.exchange_name_original
),
k as (
    select cast(((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as date) as local_date, mapped_name as exchange_name, extracted_at, total_bid_price
    from m where mapped_name is not null and total_bid_price is not null
),
o as (
    select *, row_number() over (partition by local_date, exchange_name order by extracted_at asc, total_bid_price desc) as first_rn,
              row_number() over (partition by local_date, exchange_name order by extracted_at desc, total_bid_price desc) as last_rn
    from k
)
select local_date, exchange_name, count(*) as rows,
       max(case when first_rn = 1 then total_bid_price end) as open_bid,
       max(case when last_rn = 1 then total_bid_price end) as close_bid,
       min(total_bid_price) as low_bid, max(total_bid_price) as high_bid
from o group by 1, 2
