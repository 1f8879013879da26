-- uses: company_snapshot_merge
-- The versions as they stood at the last archived list.
SELECT * REPLACE (CASE WHEN valid_to <= (SELECT max(loaded_at) FROM company_lists) THEN valid_to END AS valid_to)
FROM company_snapshot_merge
WHERE valid_from <= (SELECT max(loaded_at) FROM company_lists)
