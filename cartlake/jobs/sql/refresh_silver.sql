-- uses: check_layer_counts, quality_gate
SELECT * FROM check_layer_counts
UNION ALL
SELECT rule_no + 4, rule_name, violations, passed FROM quality_gate WHERE rule_no <= 4
