-- Official-rate names present, their rows and their benchmark column.
select case indicator_id when 4 then 'Official Retailer Dollar' else 'Official Wholesale Dollar' end as exchange_name,
       count(*) as rows,
       replace(lower(case indicator_id when 4 then 'Official Retailer Dollar' else 'Official Wholesale Dollar' end), ' ', '_') as slug
from indicators_raw where indicator_id in (4, 5) group by indicator_id
