-- uses: broker_positions_backfill
WITH weekly AS (
    SELECT broker_id, symbol, CAST(date_trunc('week', scraped_date) AS DATE) AS week_start, buy_qty, sell_qty, net_qty
    FROM broker_positions_backfill
    WHERE broker_id IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY broker_id, symbol, week_start ORDER BY scraped_date DESC, period_range DESC NULLS LAST
    ) = 1
),
islands AS (
    SELECT *, week_start - 7 * CAST(row_number() OVER (
        PARTITION BY broker_id, symbol, net_qty > 0 ORDER BY week_start
    ) AS INTEGER) AS island
    FROM weekly
)
SELECT * EXCLUDE (island),
       CAST(sum(net_qty) OVER (PARTITION BY broker_id, symbol ORDER BY week_start) AS BIGINT) AS running_net_qty,
       CASE WHEN net_qty > 0
            THEN row_number() OVER (PARTITION BY broker_id, symbol, net_qty > 0, island ORDER BY week_start)
            ELSE 0 END AS buying_streak
FROM islands
