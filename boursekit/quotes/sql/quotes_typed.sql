-- uses: examined_quotes
SELECT
    md5(coalesce(stock_symbol, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(as_of_date, '_dbt_utils_surrogate_key_null_')) AS stock_date_key,
    stock_symbol,
    company_name,
    TRY_CAST(no_of_transactions AS BIGINT) AS no_of_transactions,
    TRY_CAST(max_price AS DECIMAL(20, 4)) AS max_price,
    TRY_CAST(min_price AS DECIMAL(20, 4)) AS min_price,
    TRY_CAST(opening_price AS DECIMAL(20, 4)) AS opening_price,
    TRY_CAST(closing_price AS DECIMAL(20, 4)) AS closing_price,
    TRY_CAST(amount AS DECIMAL(20, 4)) AS amount,
    TRY_CAST(previous_closing AS DECIMAL(20, 4)) AS previous_closing,
    TRY_CAST(difference_rs AS DECIMAL(20, 4)) AS difference_rs,
    TRY_CAST(percent_change AS DECIMAL(20, 4)) AS percent_change,
    TRY_CAST(volume AS BIGINT) AS volume,
    TRY_CAST(ltv AS DECIMAL(20, 4)) AS ltv,
    TRY_CAST(as_of_date AS TIMESTAMP) AS as_of_date,
    as_of_date_string,
    TRY_CAST(trade_date AS DATE) AS trade_date,
    loaded_at
FROM examined_quotes
WHERE len(faults) = 0
