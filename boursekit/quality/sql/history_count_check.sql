-- uses: live_quotes, quote_history_backfill
SELECT * FROM (
    SELECT (SELECT count(*) FROM live_quotes) AS source_rows, count(*) AS dest_rows
    FROM (SELECT 1 FROM quote_history_backfill QUALIFY trade_date = max(trade_date) OVER ())
)
WHERE source_rows <> dest_rows
