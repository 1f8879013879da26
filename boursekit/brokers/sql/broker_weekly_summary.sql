-- uses: broker_summary_backfill
SELECT * FROM broker_summary_backfill QUALIFY scraped_date = max(scraped_date) OVER ()
