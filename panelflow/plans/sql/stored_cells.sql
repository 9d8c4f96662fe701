-- Stored values in long form: neither null nor NaN, with a panel and a date, each once.
SELECT DISTINCT * FROM (
  UNPIVOT panel_target ON COLUMNS(* EXCLUDE (panel_id, fecha)) INTO NAME series VALUE valor)
WHERE panel_id IS NOT NULL AND fecha IS NOT NULL AND NOT isnan(valor)
