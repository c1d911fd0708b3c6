SELECT target, row_seq, typed AS fields
FROM judged_export_lines
WHERE status = 'ok'
QUALIFY target <> 'monthly_class' OR row_seq = max(row_seq) OVER (PARTITION BY target, typed[1:2])
