-- Exact repeated rows in each raw table.
select 'crypto_quotes_raw' as table_name, sum(n)::bigint as total_rows, count(*) as distinct_rows, count(*) filter (where n > 1) as repeated_groups, (sum(n) - count(*))::bigint as surplus_rows from (select count(*) as n from crypto_quotes_raw group by exchange_name, ask_price, total_ask_price, bid_price, total_bid_price, updated_at, extracted_at) g
union all
select 'mep_quotes_raw' as table_name, sum(n)::bigint as total_rows, count(*) as distinct_rows, count(*) filter (where n > 1) as repeated_groups, (sum(n) - count(*))::bigint as surplus_rows from (select count(*) as n from mep_quotes_raw group by mep_name, total_bid_price, updated_at, extracted_at) g
union all
select 'other_quotes_raw' as table_name, sum(n)::bigint as total_rows, count(*) as distinct_rows, count(*) filter (where n > 1) as repeated_groups, (sum(n) - count(*))::bigint as surplus_rows from (select count(*) as n from other_quotes_raw group by exchange_name, total_ask_price, total_bid_price, updated_at, extracted_at) g
union all
select 'indicators_raw' as table_name, sum(n)::bigint as total_rows, count(*) as distinct_rows, count(*) filter (where n > 1) as repeated_groups, (sum(n) - count(*))::bigint as surplus_rows from (select count(*) as n from indicators_raw group by indicator_id, cd_serie, indicator_description, total_bid_price, updated_at, extracted_at) g
