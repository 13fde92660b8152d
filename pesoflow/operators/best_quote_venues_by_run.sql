-- Per run: the top venues quoting the best bid and the best ask, with the arbitrage signal.
with kept as (
    select * from quote_history where source_reference is not null and source_reference <> 'BCRA'
),
g as (
    select processed_ars_at,
           arg_min(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') and total_bid_price is not null then exchange_name end,
                   case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') and total_bid_price is not null then row(-total_bid_price, exchange_name) end) as best_bid_venue,
           max(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_bid_price end) as max_total_bid_price,
           arg_min(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') and total_ask_price is not null then exchange_name end,
                   case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') and total_ask_price is not null then row(total_ask_price, exchange_name) end) as best_ask_venue,
           min(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_ask_price end) as min_total_ask_price
    from kept group by 1
)
select processed_ars_at, best_bid_venue, max_total_bid_price, best_ask_venue, min_total_ask_price,
       case when min_total_ask_price = 0 then null else max_total_bid_price / min_total_ask_price - 1 end as arbitrage_ratio,
       case when min_total_ask_price = 0 then null else max_total_bid_price / min_total_ask_price - 1 end > 0.01 as is_arbitrage_opportunity
from g
