-- Per run and source: rows, extraction window, zero bids and rows with a repeated token.
with t as (
    select *, count(*) over (partition by processed_ars_at, source_reference, exchange_rate_token) as n
    from quote_history
)
select processed_ars_at, source_reference, count(*) as rows,
       min(extracted_ars_at) as first_extracted_ars_at, max(extracted_ars_at) as last_extracted_ars_at,
       count(*) filter (where total_bid_price = 0) as zero_bid_rows,
       count(*) filter (where n > 1) as repeated_token_rows
from t group by 1, 2
