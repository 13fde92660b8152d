-- Share of parsed snapshots per API name and month carrying each top-level key.
with v as (
    select *, case when json_valid(payload) then payload end as j from snapshots
),
p as (
    select api_name, date_trunc('month', extracted_at)::date as month, snapshot_id, j
    from v where j is not null and json_type(j) = 'OBJECT'
),
k as (
    select distinct api_name, month, snapshot_id, unnest(json_keys(j)) as payload_key from p
),
t as (
    select api_name, month, count(distinct snapshot_id) as parsed from p group by 1, 2
)
select k.api_name, k.month, k.payload_key, count(*) as snapshots, count(*) / any_value(t.parsed) as share
from k join t on k.api_name = t.api_name and k.month = t.month
group by 1, 2, 3
