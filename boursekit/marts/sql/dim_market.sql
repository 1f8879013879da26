-- uses: live_quotes
SELECT md5(ifnull(as_of_date_string, 'UNKNOWN')) AS market_key, as_of_date_string AS market_session_label
FROM live_quotes
GROUP BY ALL
