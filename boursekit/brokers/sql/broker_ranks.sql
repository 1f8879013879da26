-- uses: ranked_positions
SELECT * EXCLUDE (buy_qty, sell_qty) FROM ranked_positions QUALIFY scraped_date = max(scraped_date) OVER ()
