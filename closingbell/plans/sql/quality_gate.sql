WITH latest AS (SELECT status FROM run_ledger ORDER BY run_id DESC LIMIT 1),
     counts AS (SELECT (SELECT count(*) FROM run_ledger) AS runs, (SELECT count(*) FROM price_facts) AS facts),
     decided AS (
       SELECT CASE WHEN c.runs = 0 THEN 'No pipeline_runs row found'
                   WHEN (SELECT status FROM latest) = 'FAILED' THEN 'Latest pipeline run is FAILED'
                   WHEN c.facts = 0 THEN 'fact_prices is empty' END AS reason,
              (SELECT status FROM latest) AS latest_status, CAST(c.facts AS BIGINT) AS fact_rows
       FROM counts c)
SELECT reason IS NULL AS ok, reason, latest_status, fact_rows FROM decided
