-- uses: company_snapshot_merge
SELECT stock_symbol, company_name FROM company_snapshot_merge GROUP BY ALL
