-- uses: broker_running_holdings
WITH shares AS (
    SELECT *, buy_qty / nullif(sum(buy_qty) OVER w, 0) AS buy_share,
           sell_qty / nullif(sum(sell_qty) OVER w, 0) AS sell_share
    FROM broker_running_holdings
    WINDOW w AS (PARTITION BY symbol, week_start)
)
SELECT symbol, week_start, count(nullif(buy_qty, 0)) AS buyers, count(nullif(sell_qty, 0)) AS sellers,
       sum(buy_share * buy_share) AS buy_concentration, sum(sell_share * sell_share) AS sell_concentration
FROM shares
GROUP BY 1, 2
