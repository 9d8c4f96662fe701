-- Expected panel columns against the target's actual columns and types.
WITH expected AS (
  SELECT 'panel_id' AS column_name, -2 AS position, 'bigint' AS expected_type
  UNION ALL SELECT 'fecha', -1, 'date'
  UNION ALL SELECT series, position, 'double' FROM series_catalog
),
actual AS (
  SELECT column_name, lower(data_type) AS actual_type FROM information_schema.columns
  WHERE table_name = 'panel_target'
)
SELECT coalesce(e.column_name, a.column_name) AS column_name, CAST(e.position AS INTEGER) AS position,
       e.expected_type, a.actual_type,
       coalesce(e.expected_type = a.actual_type, false) AS ok
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name
