WITH RECURSIVE uses AS (
    SELECT stock_symbol, company_id FROM company_lists WHERE stock_symbol <> ''
    UNION
    SELECT stock_symbol, company_id FROM raw_companies WHERE stock_symbol <> ''
),
reachable AS (
    SELECT stock_symbol, stock_symbol AS reached FROM uses
    UNION
    SELECT r.stock_symbol, b.stock_symbol
    FROM reachable r JOIN uses a ON a.stock_symbol = r.reached JOIN uses b ON b.company_id = a.company_id
)
SELECT r.stock_symbol, min(reached) AS lineage_symbol, count(DISTINCT reached) AS symbol_count,
       count(DISTINCT company_id) AS id_count
FROM reachable r JOIN uses u ON u.stock_symbol = r.reached
GROUP BY 1
