-- uses: broker_weekly_summary
SELECT scraped_date, symbol, * EXCLUDE (scraped_date, symbol) FROM broker_weekly_summary
