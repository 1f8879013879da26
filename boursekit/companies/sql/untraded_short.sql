-- uses: untraded_companies
SELECT company_id, source_company_id, company_name, stock_symbol, sector_id, sector_name FROM untraded_companies
