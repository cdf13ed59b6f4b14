-- uses: audit_evidence
SELECT
    run_key, count(*) AS total_checks, count(*) FILTER (status = 'pass') AS pass_count,
    count(*) FILTER (status = 'fail') AS fail_count, count(*) FILTER (status = 'pending') AS pending_count,
    CASE WHEN fail_count > 0 THEN 'fail' WHEN pending_count > 0 THEN 'pending' ELSE 'pass' END AS overall_status
FROM audit_evidence GROUP BY run_key
