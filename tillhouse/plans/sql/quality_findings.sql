SELECT entity, affected_field, issue_type, failed_count AS rejected_count,
       passed_count + failed_count AS total_entity_records,
       round((100 * failed_count / total_entity_records)::DECIMAL(38, 9), 2)::DOUBLE
           AS rejection_rate_pct
FROM expectation_metrics JOIN quality_rules USING (entity, rule_name)
WHERE failed_count > 0
