-- uses: latest_completed_run, quotes_staged, live_quotes
SELECT max(run_id) AS run_id, max(start_at) AS started_at, max(end_at) AS end_at,
       (SELECT count(DISTINCT [stock_symbol]) FROM quotes_staged) AS latest_staging_liveshare_row_count,
       (SELECT count(*) FROM live_quotes) AS latest_intermediate_liveshare_row_count,
       (SELECT max(CAST(trade_date AS DATE)) FROM quotes_staged) AS current_staging_trade_date,
       (SELECT max(trade_date) FROM live_quotes) AS current_intermediate_trade_date,
       coalesce(max(status), 'UNKNOWN') AS status
FROM latest_completed_run
WHERE workflow = 'master_workflow'
