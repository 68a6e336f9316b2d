-- Pearson correlations of raw visits joined to their patients.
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
pacientes_raw AS (
  SELECT
    CASE WHEN id_paciente = '' OR id_paciente IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE id_paciente END AS id_paciente,
    CASE WHEN fecha_nacimiento = '' OR fecha_nacimiento IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE fecha_nacimiento END AS fecha_nacimiento,
    CASE WHEN genero = '' OR genero IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE genero END AS genero,
    CASE WHEN prevision = '' OR prevision IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE prevision END AS prevision,
    CASE WHEN comuna = '' OR comuna IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE comuna END AS comuna,
    CASE WHEN telefono = '' OR telefono IN ('NA','N/A','n/a','NULL','null','NaN','nan','None','<NA>','#N/A') THEN NULL ELSE telefono END AS telefono,
    archivo, fila, cargado_en
  FROM pacientes
),
j AS (
  SELECT CASE WHEN regexp_matches(v.id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(v.id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS id_consulta, CASE WHEN regexp_matches(v.id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(v.id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS id_paciente, CASE WHEN regexp_matches(v.id_medico, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(v.id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS id_medico, TRY_CAST(NULLIF(regexp_extract(v.costo, '(\d+\.?\d*)', 1), '') AS DOUBLE) AS costo, p.edad AS edad
  FROM consultas_raw v LEFT JOIN (SELECT CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS k, round_even((date_diff('day', CASE WHEN regexp_matches(fecha_nacimiento, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha_nacimiento, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha_nacimiento, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha_nacimiento, '%d/%m/%Y')::DATE END, DATE '2025-01-01') / 365.25) * 10, 0) / 10 AS edad FROM pacientes_raw WHERE CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL) p ON CASE WHEN regexp_matches(v.id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(v.id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = p.k
)
SELECT 'id_consulta' AS columna_a, 'id_consulta' AS columna_b, CASE WHEN regr_sxx(id_consulta, id_consulta) * regr_syy(id_consulta, id_consulta) > 0 THEN regr_sxy(id_consulta, id_consulta) / sqrt(regr_sxx(id_consulta, id_consulta) * regr_syy(id_consulta, id_consulta)) END AS r FROM j
UNION ALL
SELECT 'id_consulta' AS columna_a, 'id_paciente' AS columna_b, CASE WHEN regr_sxx(id_paciente, id_consulta) * regr_syy(id_paciente, id_consulta) > 0 THEN regr_sxy(id_paciente, id_consulta) / sqrt(regr_sxx(id_paciente, id_consulta) * regr_syy(id_paciente, id_consulta)) END AS r FROM j
UNION ALL
SELECT 'id_consulta' AS columna_a, 'id_medico' AS columna_b, CASE WHEN regr_sxx(id_medico, id_consulta) * regr_syy(id_medico, id_consulta) > 0 THEN regr_sxy(id_medico, id_consulta) / sqrt(regr_sxx(id_medico, id_consulta) * regr_syy(id_medico, id_consulta)) END AS r FROM j
UNION ALL
SELECT 'id_consulta' AS columna_a, 'costo' AS columna_b, CASE WHEN regr_sxx(costo, id_consulta) * regr_syy(costo, id_consulta) > 0 THEN regr_sxy(costo, id_consulta) / sqrt(regr_sxx(costo, id_consulta) * regr_syy(costo, id_consulta)) END AS r FROM j
UNION ALL
SELECT 'id_consulta' AS columna_a, 'edad' AS columna_b, CASE WHEN regr_sxx(edad, id_consulta) * regr_syy(edad, id_consulta) > 0 THEN regr_sxy(edad, id_consulta) / sqrt(regr_sxx(edad, id_consulta) * regr_syy(edad, id_consulta)) END AS r FROM j
UNION ALL
SELECT 'id_paciente' AS columna_a, 'id_consulta' AS columna_b, CASE WHEN regr_sxx(id_consulta, id_paciente) * regr_syy(id_consulta, id_paciente) > 0 THEN regr_sxy(id_consulta, id_paciente) / sqrt(regr_sxx(id_consulta, id_paciente) * regr_syy(id_consulta, id_paciente)) END AS r FROM j
UNION ALL
SELECT 'id_paciente' AS columna_a, 'id_paciente' AS columna_b, CASE WHEN regr_sxx(id_paciente, id_paciente) * regr_syy(id_paciente, id_paciente) > 0 THEN regr_sxy(id_paciente, id_paciente) / sqrt(regr_sxx(id_paciente, id_paciente) * regr_syy(id_paciente, id_paciente)) END AS r FROM j
UNION ALL
SELECT 'id_paciente' AS columna_a, 'id_medico' AS columna_b, CASE WHEN regr_sxx(id_medico, id_paciente) * regr_syy(id_medico, id_paciente) > 0 THEN regr_sxy(id_medico, id_paciente) / sqrt(regr_sxx(id_medico, id_paciente) * regr_syy(id_medico, id_paciente)) END AS r FROM j
UNION ALL
SELECT 'id_paciente' AS columna_a, 'costo' AS columna_b, CASE WHEN regr_sxx(costo, id_paciente) * regr_syy(costo, id_paciente) > 0 THEN regr_sxy(costo, id_paciente) / sqrt(regr_sxx(costo, id_paciente) * regr_syy(costo, id_paciente)) END AS r FROM j
UNION ALL
SELECT 'id_paciente' AS columna_a, 'edad' AS columna_b, CASE WHEN regr_sxx(edad, id_paciente) * regr_syy(edad, id_paciente) > 0 THEN regr_sxy(edad, id_paciente) / sqrt(regr_sxx(edad, id_paciente) * regr_syy(edad, id_paciente)) END AS r FROM j
UNION ALL
SELECT 'id_medico' AS columna_a, 'id_consulta' AS columna_b, CASE WHEN regr_sxx(id_consulta, id_medico) * regr_syy(id_consulta, id_medico) > 0 THEN regr_sxy(id_consulta, id_medico) / sqrt(regr_sxx(id_consulta, id_medico) * regr_syy(id_consulta, id_medico)) END AS r FROM j
UNION ALL
SELECT 'id_medico' AS columna_a, 'id_paciente' AS columna_b, CASE WHEN regr_sxx(id_paciente, id_medico) * regr_syy(id_paciente, id_medico) > 0 THEN regr_sxy(id_paciente, id_medico) / sqrt(regr_sxx(id_paciente, id_medico) * regr_syy(id_paciente, id_medico)) END AS r FROM j
UNION ALL
SELECT 'id_medico' AS columna_a, 'id_medico' AS columna_b, CASE WHEN regr_sxx(id_medico, id_medico) * regr_syy(id_medico, id_medico) > 0 THEN regr_sxy(id_medico, id_medico) / sqrt(regr_sxx(id_medico, id_medico) * regr_syy(id_medico, id_medico)) END AS r FROM j
UNION ALL
SELECT 'id_medico' AS columna_a, 'costo' AS columna_b, CASE WHEN regr_sxx(costo, id_medico) * regr_syy(costo, id_medico) > 0 THEN regr_sxy(costo, id_medico) / sqrt(regr_sxx(costo, id_medico) * regr_syy(costo, id_medico)) END AS r FROM j
UNION ALL
SELECT 'id_medico' AS columna_a, 'edad' AS columna_b, CASE WHEN regr_sxx(edad, id_medico) * regr_syy(edad, id_medico) > 0 THEN regr_sxy(edad, id_medico) / sqrt(regr_sxx(edad, id_medico) * regr_syy(edad, id_medico)) END AS r FROM j
UNION ALL
SELECT 'costo' AS columna_a, 'id_consulta' AS columna_b, CASE WHEN regr_sxx(id_consulta, costo) * regr_syy(id_consulta, costo) > 0 THEN regr_sxy(id_consulta, costo) / sqrt(regr_sxx(id_consulta, costo) * regr_syy(id_consulta, costo)) END AS r FROM j
UNION ALL
SELECT 'costo' AS columna_a, 'id_paciente' AS columna_b, CASE WHEN regr_sxx(id_paciente, costo) * regr_syy(id_paciente, costo) > 0 THEN regr_sxy(id_paciente, costo) / sqrt(regr_sxx(id_paciente, costo) * regr_syy(id_paciente, costo)) END AS r FROM j
UNION ALL
SELECT 'costo' AS columna_a, 'id_medico' AS columna_b, CASE WHEN regr_sxx(id_medico, costo) * regr_syy(id_medico, costo) > 0 THEN regr_sxy(id_medico, costo) / sqrt(regr_sxx(id_medico, costo) * regr_syy(id_medico, costo)) END AS r FROM j
UNION ALL
SELECT 'costo' AS columna_a, 'costo' AS columna_b, CASE WHEN regr_sxx(costo, costo) * regr_syy(costo, costo) > 0 THEN regr_sxy(costo, costo) / sqrt(regr_sxx(costo, costo) * regr_syy(costo, costo)) END AS r FROM j
UNION ALL
SELECT 'costo' AS columna_a, 'edad' AS columna_b, CASE WHEN regr_sxx(edad, costo) * regr_syy(edad, costo) > 0 THEN regr_sxy(edad, costo) / sqrt(regr_sxx(edad, costo) * regr_syy(edad, costo)) END AS r FROM j
UNION ALL
SELECT 'edad' AS columna_a, 'id_consulta' AS columna_b, CASE WHEN regr_sxx(id_consulta, edad) * regr_syy(id_consulta, edad) > 0 THEN regr_sxy(id_consulta, edad) / sqrt(regr_sxx(id_consulta, edad) * regr_syy(id_consulta, edad)) END AS r FROM j
UNION ALL
SELECT 'edad' AS columna_a, 'id_paciente' AS columna_b, CASE WHEN regr_sxx(id_paciente, edad) * regr_syy(id_paciente, edad) > 0 THEN regr_sxy(id_paciente, edad) / sqrt(regr_sxx(id_paciente, edad) * regr_syy(id_paciente, edad)) END AS r FROM j
UNION ALL
SELECT 'edad' AS columna_a, 'id_medico' AS columna_b, CASE WHEN regr_sxx(id_medico, edad) * regr_syy(id_medico, edad) > 0 THEN regr_sxy(id_medico, edad) / sqrt(regr_sxx(id_medico, edad) * regr_syy(id_medico, edad)) END AS r FROM j
UNION ALL
SELECT 'edad' AS columna_a, 'costo' AS columna_b, CASE WHEN regr_sxx(costo, edad) * regr_syy(costo, edad) > 0 THEN regr_sxy(costo, edad) / sqrt(regr_sxx(costo, edad) * regr_syy(costo, edad)) END AS r FROM j
UNION ALL
SELECT 'edad' AS columna_a, 'edad' AS columna_b, CASE WHEN regr_sxx(edad, edad) * regr_syy(edad, edad) > 0 THEN regr_sxy(edad, edad) / sqrt(regr_sxx(edad, edad) * regr_syy(edad, edad)) END AS r FROM j
