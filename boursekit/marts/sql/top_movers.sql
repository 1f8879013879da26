-- uses: live_quotes
WITH sided AS (SELECT *, unnest(['gainer', 'loser']) AS side FROM live_quotes WHERE percent_change IS NOT NULL)
SELECT stock_symbol, company_name, trade_date, previous_closing, closing_price, percent_change,
       difference_rs AS change_rs, volume,
       row_number() OVER (
           PARTITION BY side
           ORDER BY if(side = 'gainer', -percent_change, percent_change), stock_symbol, company_name, stock_date_key
       ) AS rank,
       side
FROM sided
QUALIFY rank <= 10
