SELECT company_id, company_name, stock_symbol, sector_id, sector_name FROM raw_companies
