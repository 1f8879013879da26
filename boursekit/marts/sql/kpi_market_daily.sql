-- uses: daily_bars
SELECT trade_date, count(*) AS companies_traded, CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
       avg(closing_price) AS avg_closing_price
FROM daily_bars
GROUP BY 1
