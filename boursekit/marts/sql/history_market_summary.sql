-- uses: quote_history_backfill
SELECT count(DISTINCT stock_symbol) AS total_stocks, count(DISTINCT trade_date) AS no_of_day,
       CAST(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume, sum(ifnull(amount, 0)) AS total_amount,
       CAST((sum(percent_change) * 10000000)::HUGEINT // nullif(count(percent_change), 0) * 0.0000001
            AS DECIMAL(24, 6)) AS avg_return,
       if(count(*) > 0, count(*) FILTER (percent_change > 0), NULL) AS gain_stocks,
       if(count(*) > 0, count(*) FILTER (percent_change < 0), NULL) AS loss_stocks
FROM quote_history_backfill
