-- uses: companies_clean, live_quotes, quote_history_backfill, broker_net_positions
-- Keys are unique by construction, and the other required columns are never null.
WITH quotes AS (
    SELECT 'live_quotes' AS table_name, * FROM live_quotes
    UNION ALL BY NAME
    SELECT 'quote_history_backfill' AS table_name, * FROM quote_history_backfill
),
examined AS (
    SELECT 'companies_clean' AS table_name, company_id, stock_symbol AS symbol,
           unnest(['source_company_id', 'company_name']) AS column_name,
           unnest([source_company_id IS NULL, company_name IS NULL]) AS is_null
    FROM companies_clean
    UNION ALL BY NAME
    SELECT table_name, stock_date_key, stock_symbol AS symbol, trade_date AS row_date,
           unnest(['stock_symbol', 'company_name', 'trade_date']) AS column_name,
           unnest([stock_symbol IS NULL, company_name IS NULL, trade_date IS NULL]) AS is_null
    FROM quotes
    UNION ALL BY NAME
    SELECT 'broker_net_positions' AS table_name, symbol, scraped_date AS row_date, broker_id, period_range,
           unnest(['symbol', 'broker_id', 'period_range']) AS column_name,
           unnest([symbol IS NULL, broker_id IS NULL, period_range IS NULL]) AS is_null
    FROM broker_net_positions
)
SELECT table_name, column_name, 'not_null' AS check_name, company_id, stock_date_key, symbol, row_date, broker_id,
       period_range
FROM examined WHERE is_null
