-- uses: audit_completeness, audit_step_order, audit_run_id, audit_step_counts, audit_dq_status
-- Without the wording of the messages.
SELECT * FROM audit_dq_status
UNION ALL SELECT run_key, name, status, NULL, NULL FROM audit_completeness
UNION ALL SELECT run_key, name, status, NULL, NULL FROM audit_run_id
UNION ALL SELECT run_key, name, status, metric_value::VARCHAR, expected_value::VARCHAR FROM audit_step_order
UNION ALL SELECT run_key, name, status, metric_value::VARCHAR, expected_value::VARCHAR FROM audit_step_counts
