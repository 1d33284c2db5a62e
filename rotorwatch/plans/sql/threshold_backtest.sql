-- The confusion matrix of each threshold.
SELECT
    threshold,
    count(*) FILTER (abs(z_score) > threshold AND is_faulty) AS true_flags,
    count(*) FILTER (abs(z_score) > threshold AND NOT is_faulty) AS false_flags,
    count(*) FILTER (abs(z_score) <= threshold AND is_faulty) AS missed_faults,
    count(*) FILTER (abs(z_score) <= threshold AND NOT is_faulty) AS quiet_rows,
    true_flags / nullif(true_flags + false_flags, 0) AS flag_precision,
    true_flags / nullif(true_flags + missed_faults, 0) AS fault_recall
FROM (SELECT unnest(range(2, 9)) / 2 AS threshold)
LEFT JOIN (SELECT *, unnest(range(2, 9)) / 2 AS threshold FROM labelled_days) USING (threshold)
GROUP BY threshold
