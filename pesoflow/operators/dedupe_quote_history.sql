-- Distinct rows of the quote history.
select distinct * from quote_history
