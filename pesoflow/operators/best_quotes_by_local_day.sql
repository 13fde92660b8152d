-- Best top-venue crypto bid and ask per group, with the arbitrage ratio and flag.
with kept as (
    select * from quote_history where source_reference is not null and source_reference <> 'BCRA'
),
g as (
    select cast(extracted_ars_at as date) as local_date,
           max(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_bid_price end) as max_total_bid_price,
           min(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_ask_price end) as min_total_ask_price,
           count(*) filter (where source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto')) as qualifying_rows
    from kept group by 1
)
select local_date, max_total_bid_price, min_total_ask_price,
       case when (min_total_ask_price) = 0 then null else (max_total_bid_price) / (min_total_ask_price) - 1 end as arbitrage_ratio,
       case when (min_total_ask_price) = 0 then null else (max_total_bid_price) / (min_total_ask_price) - 1 end > 0.01 as is_arbitrage_opportunity,
       qualifying_rows
from g
