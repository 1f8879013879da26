-- uses: broker_positions_backfill
-- The positions of all dates with their ranks as buyer and as seller.
SELECT *,
       row_number() OVER (w ORDER BY -net_qty, broker_id, period_range) AS top_buyer_rank,
       row_number() OVER (w ORDER BY net_qty, broker_id, period_range) AS top_dumper_rank
FROM broker_positions_backfill
WINDOW w AS (PARTITION BY scraped_date, symbol)
