-- Distinct raw venue names with rows and mapped display name (unmatched names kept).
with names as (select exchange_name as raw_name, count(*) as rows from crypto_quotes_raw group by 1)
select r.raw_name,
       case when a.exchange_name_original is not null then
            case when a.exchange_name_new is null or a.exchange_name_new in ('null', 'none') then null else a.exchange_name_new end
       else r.raw_name end as mapped_name,
       r.rows
from names r left join venue_aliases a on lower(r.raw_name) = a.exchange_name_original
