WITH newest AS (
    SELECT workflow, list(r ORDER BY end_date DESC NULLS FIRST, dag_run_id)[1:10] AS runs
    FROM workflow_runs r
    GROUP BY 1
),
chosen AS (SELECT workflow, list_filter(runs, lambda r: r.state IN ('success', 'failed'))[1] AS run FROM newest)
SELECT workflow, run.dag_run_id AS run_id, run.start_date AS start_at, run.end_date AS end_at,
       coalesce(run.state, 'UNKNOWN') AS status
FROM chosen
