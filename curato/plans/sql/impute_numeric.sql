-- Median fill value, values filled and non-null count per numeric column.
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
),
examenes_raw AS (
  SELECT
    CASE WHEN id_examen = '' OR id_examen IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_examen END AS id_examen,
    CASE WHEN id_consulta = '' OR id_consulta IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_consulta END AS id_consulta,
    CASE WHEN fecha_examen = '' OR fecha_examen IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE fecha_examen END AS fecha_examen,
    CASE WHEN tipo_examen = '' OR tipo_examen IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE tipo_examen END AS tipo_examen,
    CASE WHEN resultado = '' OR resultado IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE resultado END AS resultado,
    CASE WHEN unidad = '' OR unidad IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE unidad END AS unidad,
    CASE WHEN valor_referencia = '' OR valor_referencia IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE valor_referencia END AS valor_referencia,
    CASE WHEN laboratorio = '' OR laboratorio IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE laboratorio END AS laboratorio,
    archivo, fila, cargado_en
  FROM examenes
),
medicamentos_raw AS (
  SELECT
    CASE WHEN id_prescripcion = '' OR id_prescripcion IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_prescripcion END AS id_prescripcion,
    CASE WHEN id_consulta = '' OR id_consulta IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_consulta END AS id_consulta,
    CASE WHEN medicamento = '' OR medicamento IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE medicamento END AS medicamento,
    CASE WHEN dosis = '' OR dosis IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE dosis END AS dosis,
    CASE WHEN frecuencia = '' OR frecuencia IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE frecuencia END AS frecuencia,
    CASE WHEN duracion_dias = '' OR duracion_dias IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE duracion_dias END AS duracion_dias,
    CASE WHEN costo_unitario = '' OR costo_unitario IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE costo_unitario END AS costo_unitario,
    archivo, fila, cargado_en
  FROM medicamentos
)
SELECT 'consultas' AS tabla, 'costo' AS columna, quantile_cont(v, 0.5) AS relleno, (count(*) FILTER (WHERE v IS NULL))::BIGINT AS imputados, count(v)::BIGINT AS n FROM (SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(costo, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(costo, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT * FROM consultas_raw WHERE id_consulta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_consulta ORDER BY cargado_en, archivo, fila) = 1))
UNION ALL
SELECT 'examenes' AS tabla, 'resultado' AS columna, quantile_cont(v, 0.5) AS relleno, (count(*) FILTER (WHERE v IS NULL))::BIGINT AS imputados, count(v)::BIGINT AS n FROM (SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(resultado, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(resultado, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT * FROM examenes_raw WHERE id_examen IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_examen ORDER BY cargado_en, archivo, fila) = 1))
UNION ALL
SELECT 'medicamentos' AS tabla, 'costo_unitario' AS columna, quantile_cont(v, 0.5) AS relleno, (count(*) FILTER (WHERE v IS NULL))::BIGINT AS imputados, count(v)::BIGINT AS n FROM (SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(costo_unitario, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(costo_unitario, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT * FROM medicamentos_raw WHERE id_prescripcion IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_prescripcion ORDER BY cargado_en, archivo, fila) = 1))
UNION ALL
SELECT 'medicamentos' AS tabla, 'duracion_dias' AS columna, quantile_cont(v, 0.5) AS relleno, (count(*) FILTER (WHERE v IS NULL))::BIGINT AS imputados, count(v)::BIGINT AS n FROM (SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(duracion_dias, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(duracion_dias, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v FROM (SELECT * FROM medicamentos_raw WHERE id_prescripcion IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_prescripcion ORDER BY cargado_en, archivo, fila) = 1))
