-- uses: quote_history_backfill
SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS total_trading_days,
       round(sqrt(var_samp(percent_change)), 6) AS daily_volatility_sd,
       round(sqrt(252 * var_samp(percent_change)), 6) AS annualized_volatility_sd,
       CAST((sum(percent_change) * 10000000)::HUGEINT // count(*) * 0.0000001
            AS DECIMAL(24, 6)) AS avg_daily_return_pct,
       max(percent_change) AS max_single_day_gain_pct,
       row_number() OVER (ORDER BY annualized_volatility_sd DESC, stock_symbol, company_name) AS rank
FROM quote_history_backfill
WHERE percent_change IS NOT NULL
GROUP BY 1, 2
HAVING total_trading_days > 1
QUALIFY rank <= 10
