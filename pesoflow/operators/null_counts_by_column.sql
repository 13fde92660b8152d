-- NULL count of every column of the raw tables and the history.
select 'crypto_quotes_raw' as table_name, 'exchange_name' as column_name, count(*) filter (where exchange_name is null) as null_rows, count(*) as total_rows, count(*) filter (where exchange_name is null) = 0 as passed from crypto_quotes_raw
union all
select 'crypto_quotes_raw' as table_name, 'ask_price' as column_name, count(*) filter (where ask_price is null) as null_rows, count(*) as total_rows, count(*) filter (where ask_price is null) = 0 as passed from crypto_quotes_raw
union all
select 'crypto_quotes_raw' as table_name, 'total_ask_price' as column_name, count(*) filter (where total_ask_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_ask_price is null) = 0 as passed from crypto_quotes_raw
union all
select 'crypto_quotes_raw' as table_name, 'bid_price' as column_name, count(*) filter (where bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where bid_price is null) = 0 as passed from crypto_quotes_raw
union all
select 'crypto_quotes_raw' as table_name, 'total_bid_price' as column_name, count(*) filter (where total_bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_bid_price is null) = 0 as passed from crypto_quotes_raw
union all
select 'crypto_quotes_raw' as table_name, 'updated_at' as column_name, count(*) filter (where updated_at is null) as null_rows, count(*) as total_rows, count(*) filter (where updated_at is null) = 0 as passed from crypto_quotes_raw
union all
select 'crypto_quotes_raw' as table_name, 'extracted_at' as column_name, count(*) filter (where extracted_at is null) as null_rows, count(*) as total_rows, count(*) filter (where extracted_at is null) = 0 as passed from crypto_quotes_raw
union all
select 'mep_quotes_raw' as table_name, 'mep_name' as column_name, count(*) filter (where mep_name is null) as null_rows, count(*) as total_rows, count(*) filter (where mep_name is null) = 0 as passed from mep_quotes_raw
union all
select 'mep_quotes_raw' as table_name, 'total_bid_price' as column_name, count(*) filter (where total_bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_bid_price is null) = 0 as passed from mep_quotes_raw
union all
select 'mep_quotes_raw' as table_name, 'updated_at' as column_name, count(*) filter (where updated_at is null) as null_rows, count(*) as total_rows, count(*) filter (where updated_at is null) = 0 as passed from mep_quotes_raw
union all
select 'mep_quotes_raw' as table_name, 'extracted_at' as column_name, count(*) filter (where extracted_at is null) as null_rows, count(*) as total_rows, count(*) filter (where extracted_at is null) = 0 as passed from mep_quotes_raw
union all
select 'other_quotes_raw' as table_name, 'exchange_name' as column_name, count(*) filter (where exchange_name is null) as null_rows, count(*) as total_rows, count(*) filter (where exchange_name is null) = 0 as passed from other_quotes_raw
union all
select 'other_quotes_raw' as table_name, 'total_ask_price' as column_name, count(*) filter (where total_ask_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_ask_price is null) = 0 as passed from other_quotes_raw
union all
select 'other_quotes_raw' as table_name, 'total_bid_price' as column_name, count(*) filter (where total_bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_bid_price is null) = 0 as passed from other_quotes_raw
union all
select 'other_quotes_raw' as table_name, 'updated_at' as column_name, count(*) filter (where updated_at is null) as null_rows, count(*) as total_rows, count(*) filter (where updated_at is null) = 0 as passed from other_quotes_raw
union all
select 'other_quotes_raw' as table_name, 'extracted_at' as column_name, count(*) filter (where extracted_at is null) as null_rows, count(*) as total_rows, count(*) filter (where extracted_at is null) = 0 as passed from other_quotes_raw
union all
select 'indicators_raw' as table_name, 'indicator_id' as column_name, count(*) filter (where indicator_id is null) as null_rows, count(*) as total_rows, count(*) filter (where indicator_id is null) = 0 as passed from indicators_raw
union all
select 'indicators_raw' as table_name, 'cd_serie' as column_name, count(*) filter (where cd_serie is null) as null_rows, count(*) as total_rows, count(*) filter (where cd_serie is null) = 0 as passed from indicators_raw
union all
select 'indicators_raw' as table_name, 'indicator_description' as column_name, count(*) filter (where indicator_description is null) as null_rows, count(*) as total_rows, count(*) filter (where indicator_description is null) = 0 as passed from indicators_raw
union all
select 'indicators_raw' as table_name, 'total_bid_price' as column_name, count(*) filter (where total_bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_bid_price is null) = 0 as passed from indicators_raw
union all
select 'indicators_raw' as table_name, 'updated_at' as column_name, count(*) filter (where updated_at is null) as null_rows, count(*) as total_rows, count(*) filter (where updated_at is null) = 0 as passed from indicators_raw
union all
select 'indicators_raw' as table_name, 'extracted_at' as column_name, count(*) filter (where extracted_at is null) as null_rows, count(*) as total_rows, count(*) filter (where extracted_at is null) = 0 as passed from indicators_raw
union all
select 'quote_history' as table_name, 'exchange_rate_token' as column_name, count(*) filter (where exchange_rate_token is null) as null_rows, count(*) as total_rows, count(*) filter (where exchange_rate_token is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'exchange_name' as column_name, count(*) filter (where exchange_name is null) as null_rows, count(*) as total_rows, count(*) filter (where exchange_name is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'indicator_description' as column_name, count(*) filter (where indicator_description is null) as null_rows, count(*) as total_rows, count(*) filter (where indicator_description is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'source_reference' as column_name, count(*) filter (where source_reference is null) as null_rows, count(*) as total_rows, count(*) filter (where source_reference is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'bid_price' as column_name, count(*) filter (where bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where bid_price is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'total_bid_price' as column_name, count(*) filter (where total_bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_bid_price is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'ask_price' as column_name, count(*) filter (where ask_price is null) as null_rows, count(*) as total_rows, count(*) filter (where ask_price is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'total_ask_price' as column_name, count(*) filter (where total_ask_price is null) as null_rows, count(*) as total_rows, count(*) filter (where total_ask_price is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'avg_total_bid_price' as column_name, count(*) filter (where avg_total_bid_price is null) as null_rows, count(*) as total_rows, count(*) filter (where avg_total_bid_price is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'avg_total_ask_price' as column_name, count(*) filter (where avg_total_ask_price is null) as null_rows, count(*) as total_rows, count(*) filter (where avg_total_ask_price is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'official_retailer_dollar' as column_name, count(*) filter (where official_retailer_dollar is null) as null_rows, count(*) as total_rows, count(*) filter (where official_retailer_dollar is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'official_wholesale_dollar' as column_name, count(*) filter (where official_wholesale_dollar is null) as null_rows, count(*) as total_rows, count(*) filter (where official_wholesale_dollar is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'avg_mep_dollar' as column_name, count(*) filter (where avg_mep_dollar is null) as null_rows, count(*) as total_rows, count(*) filter (where avg_mep_dollar is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'updated_ars_at' as column_name, count(*) filter (where updated_ars_at is null) as null_rows, count(*) as total_rows, count(*) filter (where updated_ars_at is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'extracted_ars_at' as column_name, count(*) filter (where extracted_ars_at is null) as null_rows, count(*) as total_rows, count(*) filter (where extracted_ars_at is null) = 0 as passed from quote_history
union all
select 'quote_history' as table_name, 'processed_ars_at' as column_name, count(*) filter (where processed_ars_at is null) as null_rows, count(*) as total_rows, count(*) filter (where processed_ars_at is null) = 0 as passed from quote_history
