-- Mean first-number cost per normalised specialty of the raw visits.
WITH consultas_raw AS (
  SELECT
    CASE WHEN id_consulta = '' OR id_consulta IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_consulta END AS id_consulta,
    CASE WHEN id_paciente = '' OR id_paciente IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_paciente END AS id_paciente,
    CASE WHEN id_medico = '' OR id_medico IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_medico END AS id_medico,
    CASE WHEN fecha = '' OR fecha IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE fecha END AS fecha,
    CASE WHEN especialidad = '' OR especialidad IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE especialidad END AS especialidad,
    CASE WHEN diagnostico_principal = '' OR diagnostico_principal IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE diagnostico_principal END AS diagnostico_principal,
    CASE WHEN diagnostico_secundario = '' OR diagnostico_secundario IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE diagnostico_secundario END AS diagnostico_secundario,
    CASE WHEN costo = '' OR costo IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE costo END AS costo,
    archivo, fila, cargado_en
  FROM consultas
)
SELECT array_to_string(list_transform(regexp_extract_all(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS especialidad, avg(TRY_CAST(NULLIF(regexp_extract(costo, '(\d+\.?\d*)', 1), '') AS DOUBLE)) AS costo_medio
FROM consultas_raw
WHERE especialidad IS NOT NULL
GROUP BY 1
ORDER BY costo_medio NULLS FIRST, especialidad
