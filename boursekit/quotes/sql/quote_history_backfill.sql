-- uses: labelled_quotes
SELECT * FROM labelled_quotes q
WHERE as_of_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_date_key ORDER BY loaded_at DESC, q) = 1
