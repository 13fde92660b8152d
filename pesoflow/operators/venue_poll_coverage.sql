-- Monthly share of polls in which each raw venue name answered.
with p as (select distinct date_trunc('month', extracted_at)::date as month, exchange_name, extracted_at from crypto_quotes_raw),
t as (select month, count(distinct extracted_at) as polls_total from p group by 1),
a as (select month, exchange_name, count(*) as polls_answered from p group by 1, 2)
select a.month, a.exchange_name, a.polls_answered, t.polls_total, a.polls_answered / t.polls_total as coverage
from a join t using (month)
