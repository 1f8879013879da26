-- uses: quote_history_backfill
SELECT trade_date, count(*) AS row_count,
       count(*) FILTER (stock_symbol IS NULL OR company_name IS NULL OR trade_date IS NULL) AS bad_rows,
       if(bad_rows = 0, row_count, 0) AS published_rows, if(bad_rows = 0, 0, row_count) AS held_rows
FROM quote_history_backfill
GROUP BY 1
