-- The full summary inside the range, and the first load's outside it.
SELECT *, 'backfill' AS load_name
FROM period_summary
WHERE period_date BETWEEN '2025-11-01' AND '2025-11-03'
UNION ALL
SELECT *, 'initial' FROM early_summary WHERE period_date NOT BETWEEN '2025-11-01' AND '2025-11-03'
