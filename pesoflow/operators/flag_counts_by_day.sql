-- Daily counts of true, false and NULL alert flags in the mart.
with kept as (
    select * from quote_history where source_reference is not null and source_reference <> 'BCRA'
),
best as (
    select processed_ars_at,
           max(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_bid_price end) as max_total_bid_price,
           min(case when source_reference = 'Criptoya - Cripto' and exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') then total_ask_price end) as min_total_ask_price
    from kept group by 1
),
j as (
    select k.*, b.max_total_bid_price, b.min_total_ask_price,
           case when (official_retailer_dollar) = 0 then null else (total_bid_price) / (official_retailer_dollar) - 1 end as g_retail,
           case when (official_wholesale_dollar) = 0 then null else (total_bid_price) / (official_wholesale_dollar) - 1 end as g_wholesale,
           case when (avg_mep_dollar) = 0 then null else (total_bid_price) / (avg_mep_dollar) - 1 end as g_mep,
           case when (b.min_total_ask_price) = 0 then null else (b.max_total_bid_price) / (b.min_total_ask_price) - 1 end as arb
    from kept k join best b on k.processed_ars_at = b.processed_ars_at
),
mart as (
    select exchange_rate_token, exchange_name, indicator_description, source_reference,
           bid_price, ask_price, total_bid_price, total_ask_price, avg_total_bid_price, avg_total_ask_price,
           max_total_bid_price, min_total_ask_price,
           official_retailer_dollar, official_wholesale_dollar, avg_mep_dollar,
           g_retail as gap_over_official_retailer_exchange_rate,
           g_wholesale as gap_over_official_wholesale_exchange_rate,
           g_mep as gap_over_mep_exchange_rate,
           case when (total_bid_price) = 0 then null else (total_ask_price) / (total_bid_price) - 1 end as spread,
           arb as arbitrage_ratio,
           exchange_name like '%P2P%' as is_p2p_exchange,
           exchange_name in ('Buenbit', 'Ripio', 'Satoshitango', 'Decrypto', 'Letsbit', 'Binance', 'Fiwind', 'Lemon Cash', 'Belo', 'Tiendacrypto', 'Cocos Crypto') as is_top_cripto_exchanges,
           g_mep > 0.03 as is_high_mep_gap,
           arb > 0.01 as is_arbitrage_opportunity,
           g_wholesale > 0.45 as is_high_official_gap,
           updated_ars_at, extracted_ars_at, processed_ars_at
    from j
)
select cast(extracted_ars_at as date) as local_date, count(*) as rows,
       count(*) filter (where is_high_official_gap) as is_high_official_gap_true,
       count(*) filter (where not is_high_official_gap) as is_high_official_gap_false,
       count(*) filter (where is_high_official_gap is null) as is_high_official_gap_null,
       count(*) filter (where is_high_mep_gap) as is_high_mep_gap_true,
       count(*) filter (where not is_high_mep_gap) as is_high_mep_gap_false,
       count(*) filter (where is_high_mep_gap is null) as is_high_mep_gap_null,
       count(*) filter (where is_arbitrage_opportunity) as is_arbitrage_opportunity_true,
       count(*) filter (where not is_arbitrage_opportunity) as is_arbitrage_opportunity_false,
       count(*) filter (where is_arbitrage_opportunity is null) as is_arbitrage_opportunity_null
from mart group by 1
