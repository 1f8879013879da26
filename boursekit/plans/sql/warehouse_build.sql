-- uses: quotes_staged, broker_net_positions, broker_weekly_summary, untraded_companies, dim_company, dim_market
-- uses: daily_market_summary, top_turnover, top_volume, top_intraday_volatility, top_movers, history_market_summary
-- uses: history_top_turnover, history_top_volume, history_top_volatility, history_top_movers
SELECT 'staging' AS layer, 'companies_staged' AS table_name, count(*) AS row_count FROM raw_companies
UNION ALL SELECT 'staging', 'quotes_staged', count(*) FROM quotes_staged
UNION ALL SELECT 'staging', 'broker_staged', count(*) FROM broker_staged
UNION ALL SELECT 'intermediate', 'companies_clean', count(*) FROM companies_clean
UNION ALL SELECT 'intermediate', 'live_quotes', count(*) FROM live_quotes
UNION ALL SELECT 'intermediate', 'quote_history_backfill', count(*) FROM quote_history_backfill
UNION ALL SELECT 'intermediate', 'broker_net_positions', count(*) FROM broker_net_positions
UNION ALL SELECT 'intermediate', 'untraded_short', count(*) FROM untraded_companies
UNION ALL SELECT 'snapshots', 'company_snapshot_merge', count(*) FROM company_snapshot_merge
UNION ALL SELECT 'gold_dim', 'dim_company', count(*) FROM dim_company
UNION ALL SELECT 'gold_dim', 'dim_date', DATE '2030-12-31' - DATE '2020-01-01' + 1
UNION ALL SELECT 'gold_dim', 'dim_market', count(*) FROM dim_market
UNION ALL SELECT 'gold_dim', 'dim_price_band', 5
UNION ALL SELECT 'daily_fct', 'untraded_companies', count(*) FROM untraded_companies
UNION ALL SELECT 'daily_fct', 'daily_market_summary', count(*) FROM daily_market_summary
UNION ALL SELECT 'daily_fct', 'top_turnover', count(*) FROM top_turnover
UNION ALL SELECT 'daily_fct', 'top_volume', count(*) FROM top_volume
UNION ALL SELECT 'daily_fct', 'top_intraday_volatility', count(*) FROM top_intraday_volatility
UNION ALL SELECT 'daily_fct', 'top_movers', count(*) FROM top_movers
UNION ALL SELECT 'historical_fct', 'history_market_summary', count(*) FROM history_market_summary
UNION ALL SELECT 'historical_fct', 'history_top_turnover', count(*) FROM history_top_turnover
UNION ALL SELECT 'historical_fct', 'history_top_volume', count(*) FROM history_top_volume
UNION ALL SELECT 'historical_fct', 'history_top_volatility', count(*) FROM history_top_volatility
UNION ALL SELECT 'historical_fct', 'history_top_movers', count(*) FROM history_top_movers
UNION ALL SELECT 'broker_holding_fct', 'broker_weekly_summary', count(*) FROM broker_weekly_summary
UNION ALL SELECT 'broker_holding_fct', 'broker_summary_backfill', count(*) FROM broker_summary_backfill
