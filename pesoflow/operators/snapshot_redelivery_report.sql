-- Snapshots landed more than once.
select snapshot_id, arg_min(api_name, landed_at) as api_name, arg_min(extracted_at, landed_at) as extracted_at,
       count(*) as copies, min(landed_at) as first_landed_at, max(landed_at) as last_landed_at
from snapshots group by 1 having count(*) > 1
