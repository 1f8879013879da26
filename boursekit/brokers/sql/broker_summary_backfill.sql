-- uses: ranked_positions
WITH totals AS (
    SELECT scraped_date, period_range, symbol, sum(buy_qty) AS bought, sum(sell_qty) AS sold,
           nullif(bought + sold, 0) AS traded,
           map_from_entries(list((top_buyer_rank, broker_id || ' (' || net_qty || ')'))
                            FILTER (symbol || period_range IS NOT NULL)) AS buyers,
           map_from_entries(list((top_dumper_rank, broker_id || ' (' || abs(net_qty) || ')'))
                            FILTER (symbol || period_range IS NOT NULL)) AS dumpers
    FROM ranked_positions
    GROUP BY 1, 2, 3
)
SELECT scraped_date, period_range, symbol,
       CAST(bought AS BIGINT) AS total_buy_qty, CAST(sold AS BIGINT) AS total_sell_qty,
       CAST(CAST((20000 * bought + traded) // (2 * traded) AS INTEGER) * 0.01
            AS DECIMAL(5, 2)) AS weekly_buy_pressure_pct,
       CAST(CAST((20000 * sold + traded) // (2 * traded) AS INTEGER) * 0.01
            AS DECIMAL(5, 2)) AS weekly_sell_pressure_pct,
       buyers[1] AS rank_1_buyer, buyers[2] AS rank_2_buyer, buyers[3] AS rank_3_buyer,
       dumpers[1] AS rank_1_dumper, dumpers[2] AS rank_2_dumper, dumpers[3] AS rank_3_dumper,
       CASE WHEN 100 * bought >= 60 * traded THEN 'BULLISH'
            WHEN 100 * sold >= 60 * traded THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment_status
FROM totals
