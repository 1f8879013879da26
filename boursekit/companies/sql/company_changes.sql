-- uses: company_history_backfill
WITH steps AS (
    SELECT v.*, o.valid_to AS old_until, o.company_name AS old_name, o.sector_id AS old_sector_id,
           o.sector_name AS old_sector
    FROM company_history_backfill v
    ASOF LEFT JOIN company_history_backfill o ON o.stock_symbol = v.stock_symbol AND v.valid_from > o.valid_from
)
SELECT stock_symbol, valid_from AS changed_at, if(old_until IS NULL, 'listed', 'relisted') AS event,
       old_name AS old_value, company_name AS new_value
FROM steps WHERE old_until IS DISTINCT FROM valid_from
UNION ALL
SELECT stock_symbol, valid_from, 'renamed', old_name, company_name
FROM steps WHERE old_until = valid_from AND old_name IS DISTINCT FROM company_name
UNION ALL
SELECT stock_symbol, valid_from, 'reclassified', old_sector, sector_name
FROM steps WHERE old_until = valid_from AND (old_sector_id, old_sector) IS DISTINCT FROM (sector_id, sector_name)
UNION ALL
SELECT v.stock_symbol, v.valid_to, 'delisted', v.company_name, NULL
FROM steps v ANTI JOIN steps n ON n.stock_symbol = v.stock_symbol AND n.valid_from = v.valid_to
WHERE v.valid_to IS NOT NULL
