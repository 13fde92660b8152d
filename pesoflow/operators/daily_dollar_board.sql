-- Daily informal, bond-implied and crypto bids against the official wholesale rate.
with g as (
    select cast(extracted_ars_at as date) as local_date,
           avg(case when exchange_name = 'Black' and source_reference = 'Criptoya - USD' then total_bid_price end) as black_bid,
           avg(case when source_reference = 'Criptoya - MEP' then total_bid_price end) as mep_bid,
           avg(case when source_reference = 'Criptoya - Cripto' then total_bid_price end) as crypto_bid,
           avg(case when exchange_name = 'Official Wholesale Dollar' and source_reference = 'BCRA' then total_bid_price end) as official_wholesale
    from quote_history group by 1
)
select local_date, black_bid, mep_bid, crypto_bid, official_wholesale,
       case when (official_wholesale) = 0 then null else (black_bid) / (official_wholesale) - 1 end as black_gap,
       case when (official_wholesale) = 0 then null else (mep_bid) / (official_wholesale) - 1 end as mep_gap,
       case when (official_wholesale) = 0 then null else (crypto_bid) / (official_wholesale) - 1 end as crypto_gap
from g
