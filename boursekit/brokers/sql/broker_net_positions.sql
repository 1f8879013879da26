-- uses: broker_positions_backfill
SELECT * FROM broker_positions_backfill QUALIFY scraped_date = max(scraped_date) OVER ()
