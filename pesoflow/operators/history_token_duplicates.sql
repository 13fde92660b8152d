-- History tokens that occur in more than one row.
select exchange_rate_token, count(*) as occurrences
from quote_history where exchange_rate_token is not null
group by 1 having count(*) > 1
