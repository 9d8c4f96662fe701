-- Each stored date's parts and Spanish label.
SELECT fecha, CAST(day(fecha) AS INTEGER) AS day, CAST(month(fecha) AS INTEGER) AS month,
       CAST(year(fecha) AS INTEGER) AS year, ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(fecha)] AS month_name,
       day(fecha) || ' de ' || ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(fecha)] || ' de ' || year(fecha) AS label,
       strftime(fecha, '%Y-%m-%d') AS iso
FROM (SELECT DISTINCT fecha FROM panel_target WHERE fecha IS NOT NULL)
