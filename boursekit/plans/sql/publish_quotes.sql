-- uses: live_quotes
SELECT * FROM live_quotes
