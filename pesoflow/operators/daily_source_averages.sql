-- Rows and mean zero-filled bid and ask per source and UTC extraction date.
select 'Criptoya - Cripto' as source_reference, cast(extracted_at as date) as extracted_date, count(*) as rows,
       avg(coalesce(total_bid_price, 0)) as avg_total_bid_price, avg(coalesce(total_ask_price, 0)) as avg_total_ask_price
from crypto_quotes_raw group by 2
union all
select 'Criptoya - MEP', cast(extracted_at as date), count(*), avg(coalesce(total_bid_price, 0)), cast(null as double)
from mep_quotes_raw group by 2
union all
select 'BCRA', cast(extracted_at as date), count(*), avg(coalesce(total_bid_price, 0)), cast(null as double)
from indicators_raw where indicator_id in (4, 5) group by 2
union all
select 'Criptoya - USD', cast(extracted_at as date), count(*), avg(coalesce(total_bid_price, 0)), avg(coalesce(total_ask_price, 0))
from other_quotes_raw group by 2
