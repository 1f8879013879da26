-- uses: quotes_typed
-- Every typed quote with the history's calendar labels.
SELECT
    * EXCLUDE (loaded_at),
    CAST(week(as_of_date) AS INTEGER) AS no_of_weeks,
    replace(dayname(as_of_date), 'Saturday', 'Weekend/Holiday') AS no_of_days,
    loaded_at
FROM quotes_typed
