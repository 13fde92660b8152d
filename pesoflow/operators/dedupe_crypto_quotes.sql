-- Distinct rows of the raw crypto table.
select distinct * from crypto_quotes_raw
