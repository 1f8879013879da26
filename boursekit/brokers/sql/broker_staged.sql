SELECT broker AS broker_id, symbol, type AS transaction_type, CAST(round(abs(quantity)) AS BIGINT) AS quantity,
       TRY_CAST(h.scraped_at AS TIMESTAMP) AS scraped_at,
       CAST(TRY_CAST(h.scraped_at AS TIMESTAMP) AS DATE) AS scraped_date, period_range
FROM broker_holdings h
WHERE coalesce(trim(h.scraped_at, ' '), '') = ''
   OR regexp_full_match(h.scraped_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
      AND TRY_CAST(h.scraped_at AS TIMESTAMP) IS NOT NULL
