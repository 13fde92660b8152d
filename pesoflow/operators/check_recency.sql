-- Freshness of the four staged sources against the current local time (30-minute target).
with n as (
    select 'stage_crypto' as model, max(extracted_at) as m from crypto_quotes_raw
    union all select 'stage_mep', max(extracted_at) from mep_quotes_raw
    union all select 'stage_official', max(extracted_at) from indicators_raw where indicator_id in (4, 5)
    union all select 'stage_other', max(extracted_at) from other_quotes_raw
),
l as (
    select model, ((m) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Argentina/Buenos_Aires' as newest_extracted_ars_at from n
)
select model, newest_extracted_ars_at,
       newest_extracted_ars_at is null
           or newest_extracted_ars_at < (current_timestamp AT TIME ZONE 'America/Argentina/Buenos_Aires') - interval 30 minute as stale,
       'warn' as severity
from l
