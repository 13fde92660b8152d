-- Each rate is the mean of the newest poll with a price that is not later than the quote.
with wholesale as (
  select extracted_at, avg(total_bid_price) as rate from indicators_raw
  where indicator_id = 5 and total_bid_price <> 0 group by all
), mep as (
  select extracted_at, avg(total_bid_price) as rate from mep_quotes_raw where total_bid_price <> 0 group by all
), black as (
  select extracted_at, avg(total_bid_price) as rate from other_quotes_raw
  where exchange_name = 'blue' and total_bid_price <> 0 group by all
)
select q.exchange_name, q.extracted_at, q.total_bid_price,
  w.rate as official_wholesale, m.rate as mep_dollar, b.rate as black_dollar,
  q.total_bid_price / w.rate - 1 as gap_over_wholesale,
  q.total_bid_price / m.rate - 1 as gap_over_mep,
  q.total_bid_price / b.rate - 1 as gap_over_black
from crypto_quotes_raw q
asof left join wholesale w on q.extracted_at >= w.extracted_at
asof left join mep m on q.extracted_at >= m.extracted_at
asof left join black b on q.extracted_at >= b.extracted_at
