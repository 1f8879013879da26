-- uses: companies_clean, live_quotes
SELECT * FROM companies_clean c
WHERE NOT EXISTS (SELECT 1 FROM live_quotes q WHERE (q.stock_symbol <> c.stock_symbol) IS NOT TRUE)
