-- Every raw quote with the list of its malformed values.
SELECT *, list_filter(
    list_transform([
        {'name': 'no_of_transactions', 'text': no_of_transactions}, {'name': 'volume', 'text': volume}
    ], lambda f: struct_insert(f, ok := regexp_full_match(f.text, ' *[+-]?[0-9]+ *')
                                        AND TRY_CAST(f.text AS BIGINT) IS NOT NULL))
    || list_transform([
        {'name': 'max_price', 'text': max_price}, {'name': 'min_price', 'text': min_price},
        {'name': 'opening_price', 'text': opening_price}, {'name': 'closing_price', 'text': closing_price},
        {'name': 'amount', 'text': amount}, {'name': 'previous_closing', 'text': previous_closing},
        {'name': 'difference_rs', 'text': difference_rs}, {'name': 'percent_change', 'text': percent_change},
        {'name': 'ltv', 'text': ltv}
    ], lambda f: struct_insert(f, ok := regexp_full_match(f.text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                        AND TRY_CAST(f.text AS DECIMAL(20, 4)) IS NOT NULL))
    || [
        {'name': 'as_of_date', 'text': as_of_date,
         'ok': regexp_full_match(as_of_date, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
               AND TRY_CAST(as_of_date AS TIMESTAMP) IS NOT NULL},
        {'name': 'trade_date', 'text': trade_date,
         'ok': regexp_full_match(trade_date, ' *\d{4}-\d\d-\d\d *') AND TRY_CAST(trade_date AS DATE) IS NOT NULL}
    ],
    lambda f: trim(f.text, ' ') <> '' AND NOT f.ok
) AS faults
FROM raw_quotes
