SELECT _load_timestamp AS loaded_at, entity, rule_name,
       count(*) FILTER (NOT list_contains(failed, affected_field)) AS passed_count,
       count(*) FILTER (list_contains(failed, affected_field)) AS failed_count
FROM quality_rules JOIN checked_rows USING (entity)
GROUP BY ALL
