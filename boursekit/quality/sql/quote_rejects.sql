-- uses: examined_quotes
SELECT fault.name AS column_name, fault.text AS raw_value, count(*) AS row_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT loaded_at, unnest(faults) AS fault FROM examined_quotes)
GROUP BY 1, 2
