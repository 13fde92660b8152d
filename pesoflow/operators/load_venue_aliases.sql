-- The validated lookup, values unchanged.
select exchange_name_original, exchange_name_new from venue_aliases
