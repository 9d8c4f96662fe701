-- Observations that cannot enter a panel, with the first rule each breaks.
SELECT * FROM (
  SELECT o.obs_id, o.panel_id, o.code, o.fecha, o.valor,
         CASE WHEN o.code IS NULL OR o.code NOT IN (SELECT code FROM series_catalog) THEN 'unknown_code'
              WHEN o.fecha IS NULL THEN 'null_fecha'
              WHEN o.valor IS NULL THEN 'null_valor'
              WHEN isnan(o.valor) THEN 'nan_valor' END AS reason
  FROM observations o)
WHERE reason IS NOT NULL
