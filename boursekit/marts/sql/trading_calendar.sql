-- uses: kpi_market_daily
WITH days AS (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS trade_date
    FROM kpi_market_daily
)
SELECT CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) AS date_key, trade_date, year(trade_date)::INTEGER AS year,
       quarter(trade_date)::INTEGER AS quarter, month(trade_date)::INTEGER AS month,
       printf('%-9s', monthname(trade_date)) AS month_name, isodow(trade_date)::INTEGER AS day_of_week,
       printf('%-9s', dayname(trade_date)) AS day_name, day_of_week > 5 AS is_weekend,
       coalesce(companies_traded, 0) AS stocks_traded,
       if(stocks_traded > 0, if(is_weekend, 'weekend session', 'session'), if(is_weekend, 'weekend', 'holiday'))
           AS day_type
FROM days LEFT JOIN kpi_market_daily USING (trade_date)
