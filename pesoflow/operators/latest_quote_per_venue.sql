-- Most recent raw quote of each mapped venue.
with m as (
    select case when a.exchange_name_original is not null then case when a.exchange_name_new is null or a.exchange_name_new in ('null', 'none') then null else a.exchange_name_new end else r.exchange_name end as mapped_name, r.*
    from crypto_quotes_raw r left join venue_aliases a on lower(r.exchange_name) = a.exchange_name_original
),
ranked as (
    select *, row_number() over (partition by mapped_name
        order by extracted_at desc nulls last, updated_at desc nulls last,
                 total_bid_price desc nulls last, total_ask_price desc nulls last) as rn
    from m where mapped_name is not null
)
select mapped_name as exchange_name, ask_price, total_ask_price, bid_price, total_bid_price, updated_at, extracted_at
from ranked where rn = 1
