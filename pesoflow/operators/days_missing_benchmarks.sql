-- Local dates with rows lacking an official or MEP benchmark.
select * from (
    select cast(extracted_ars_at as date) as local_date, count(*) as rows,
           count(*) filter (where coalesce(official_retailer_dollar, 0) = 0) as no_retailer,
           count(*) filter (where coalesce(official_wholesale_dollar, 0) = 0) as no_wholesale,
           count(*) filter (where coalesce(avg_mep_dollar, 0) = 0) as no_mep
    from quote_history group by 1
) where no_retailer > 0 or no_wholesale > 0 or no_mep > 0
