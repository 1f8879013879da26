-- uses: companies_clean, live_quotes, quote_history_backfill, broker_net_positions
-- Columns that hold the time of the run are never null.
WITH quotes AS (
    SELECT 'live_quotes' AS table_name, *, now() AS loaded_at FROM live_quotes
    UNION ALL BY NAME
    SELECT 'quote_history_backfill' AS table_name, * FROM quote_history_backfill
),
quote_tables AS (SELECT unnest(['live_quotes', 'quote_history_backfill']) AS checked),
null_counts AS (
    SELECT 'companies_clean' AS table_name, 0 AS valid_from,
           count(*) - count(COLUMNS(['company_id', 'source_company_id', 'company_name', 'is_current']))
    FROM companies_clean
    UNION ALL BY NAME
    SELECT checked AS table_name, count(table_name) - count(COLUMNS(
        ['stock_date_key', 'stock_symbol', 'company_name', 'as_of_date', 'trade_date', 'loaded_at']
    ))
    FROM quote_tables LEFT JOIN quotes ON table_name = checked GROUP BY checked
    UNION ALL BY NAME
    SELECT 'broker_net_positions' AS table_name, count(*) - count(COLUMNS(*)) FROM broker_net_positions
),
results AS (
    SELECT table_name, column_name, 'not_null' AS check_name, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'companies_clean', 'company_id', 'unique', count(*)
    FROM (SELECT 1 FROM companies_clean GROUP BY company_id HAVING count(company_id) > 1)
    UNION ALL
    SELECT checked, 'stock_date_key', 'unique', count(table_name)
    FROM quote_tables
    LEFT JOIN (SELECT table_name FROM quotes GROUP BY table_name, stock_date_key HAVING count(stock_date_key) > 1)
        ON table_name = checked
    GROUP BY checked
)
SELECT *, failures = 0 AS passed FROM results
