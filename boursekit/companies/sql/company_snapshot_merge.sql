-- The versions after all archived lists and then the current one, a week after the last.
WITH all_lists AS (
    SELECT * FROM company_lists
    UNION ALL
    SELECT *, (SELECT max(loaded_at) + INTERVAL 168 HOURS FROM company_lists) FROM raw_companies
),
cleaned AS (
    SELECT * FROM all_lists
    WHERE lower(trim(sector_name, ' ')) NOT IN ('', 'corporate debenture', 'mutual fund')
    QUALIFY row_number() OVER (
        PARTITION BY loaded_at, company_id ORDER BY company_name DESC NULLS FIRST, stock_symbol, sector_id, sector_name
    ) = 1
),
occasions AS (
    SELECT stock_symbol, unnest((SELECT list(DISTINCT loaded_at) || [max(loaded_at) + INTERVAL 168 HOURS]
                                 FROM company_lists)) AS loaded_at
    FROM (SELECT DISTINCT stock_symbol FROM cleaned WHERE stock_symbol IS NOT NULL)
),
states AS (
    SELECT stock_symbol, loaded_at, company_id, company_name, sector_id, sector_name,
           CASE WHEN sector_name IS NOT NULL THEN (company_name, sector_id, sector_name) END AS state
    FROM occasions LEFT JOIN cleaned USING (stock_symbol, loaded_at)
    QUALIFY count(*) OVER (PARTITION BY stock_symbol, loaded_at) = 1
),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stock_symbol ORDER BY loaded_at)
)
SELECT stock_symbol, company_id AS source_company_id, company_name, sector_id, sector_name,
       md5(stock_symbol || '-' || epoch_us(loaded_at)) AS version_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY stock_symbol ORDER BY loaded_at) AS valid_to
FROM changes
QUALIFY state IS NOT NULL
