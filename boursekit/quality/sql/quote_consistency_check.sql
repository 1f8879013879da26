-- uses: quote_history_backfill
SELECT trade_date, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations
FROM quote_history_backfill, LATERAL (VALUES
    ('open within range', opening_price BETWEEN min_price AND max_price),
    ('close within range', closing_price BETWEEN min_price AND max_price),
    ('close is positive', closing_price > 0),
    ('change matches closes',
     CASE WHEN previous_closing > 0 THEN abs(closing_price - previous_closing - difference_rs) <= 0.01 END),
    ('percent has the sign of the change', sign(percent_change) * sign(difference_rs) >= 0),
    ('volume covers the trades', volume >= no_of_transactions)
) rules (rule, holds)
GROUP BY 1, 2
