-- Per local date and bond: mean immediate and next-day bond-implied prices and the next-day premium.
with p as (
    select cast(((extracted_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as date) as local_date,
           split_part(mep_name, ' ', 2) as bond, mep_name like '% ci' as ci, total_bid_price as price
    from mep_quotes_raw
    where mep_name in ('mep al30 ci', 'mep gd30 ci', 'mep al30 24 hs', 'mep gd30 24 hs') and total_bid_price > 0
),
g as (
    select local_date, bond,
           count(*) filter (where ci) as ci_rows, avg(case when ci then price end) as ci_avg_price,
           count(*) filter (where not ci) as next_day_rows, avg(case when not ci then price end) as next_day_avg_price
    from p group by 1, 2
)
select *, case when ci_avg_price = 0 then null else next_day_avg_price / ci_avg_price - 1 end as settlement_premium from g
