-- Without valid_from and loaded_at, which are the time of the run.
WITH kept AS (
    SELECT * FROM raw_companies
    WHERE lower(trim(sector_name, ' ')) NOT IN ('', 'corporate debenture', 'mutual fund')
    QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY company_name DESC NULLS FIRST, stock_symbol, sector_id, sector_name
    ) = 1
)
SELECT row_number() OVER (ORDER BY kept.company_id) AS company_id, kept.company_id AS source_company_id,
       company_name, stock_symbol, sector_id, sector_name, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
FROM kept
