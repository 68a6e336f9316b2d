-- Type hints for raw text columns.
WITH pacientes_raw AS (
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
consultas_raw AS (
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
),
st AS (
SELECT 'pacientes' AS tabla, 'id_paciente' AS columna, count(id_paciente) AS n, count(CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_paciente, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_paciente, '%Y-%m-%d')::DATE WHEN regexp_matches(id_paciente, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_paciente, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_paciente IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_paciente AS x, count(*) AS k FROM pacientes_raw WHERE id_paciente IS NOT NULL AND CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'fecha_nacimiento' AS columna, count(fecha_nacimiento) AS n, count(CASE WHEN regexp_matches(fecha_nacimiento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(fecha_nacimiento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(fecha_nacimiento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(fecha_nacimiento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(fecha_nacimiento, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha_nacimiento, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha_nacimiento, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha_nacimiento, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE fecha_nacimiento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE fecha_nacimiento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE fecha_nacimiento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE fecha_nacimiento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE fecha_nacimiento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE fecha_nacimiento IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT fecha_nacimiento AS x, count(*) AS k FROM pacientes_raw WHERE fecha_nacimiento IS NOT NULL AND CASE WHEN regexp_matches(fecha_nacimiento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'genero' AS columna, count(genero) AS n, count(CASE WHEN regexp_matches(genero, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(genero, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(genero, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(genero, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(genero, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(genero, '%Y-%m-%d')::DATE WHEN regexp_matches(genero, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(genero, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE genero IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE genero IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE genero IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE genero IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE genero IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE genero IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT genero AS x, count(*) AS k FROM pacientes_raw WHERE genero IS NOT NULL AND CASE WHEN regexp_matches(genero, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'prevision' AS columna, count(prevision) AS n, count(CASE WHEN regexp_matches(prevision, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(prevision, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(prevision, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(prevision, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(prevision, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(prevision, '%Y-%m-%d')::DATE WHEN regexp_matches(prevision, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(prevision, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE prevision IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE prevision IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE prevision IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE prevision IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE prevision IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE prevision IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT prevision AS x, count(*) AS k FROM pacientes_raw WHERE prevision IS NOT NULL AND CASE WHEN regexp_matches(prevision, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'comuna' AS columna, count(comuna) AS n, count(CASE WHEN regexp_matches(comuna, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(comuna, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(comuna, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(comuna, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(comuna, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(comuna, '%Y-%m-%d')::DATE WHEN regexp_matches(comuna, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(comuna, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE comuna IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE comuna IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE comuna IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE comuna IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE comuna IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE comuna IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT comuna AS x, count(*) AS k FROM pacientes_raw WHERE comuna IS NOT NULL AND CASE WHEN regexp_matches(comuna, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'telefono' AS columna, count(telefono) AS n, count(CASE WHEN regexp_matches(telefono, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(telefono, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(telefono, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(telefono, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(telefono, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(telefono, '%Y-%m-%d')::DATE WHEN regexp_matches(telefono, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(telefono, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE telefono IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE telefono IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE telefono IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE telefono IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE telefono IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE telefono IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT telefono AS x, count(*) AS k FROM pacientes_raw WHERE telefono IS NOT NULL AND CASE WHEN regexp_matches(telefono, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM pacientes_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_consulta' AS columna, count(id_consulta) AS n, count(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_consulta, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_consulta, '%Y-%m-%d')::DATE WHEN regexp_matches(id_consulta, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_consulta, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_consulta IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_consulta AS x, count(*) AS k FROM consultas_raw WHERE id_consulta IS NOT NULL AND CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_paciente' AS columna, count(id_paciente) AS n, count(CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_paciente, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_paciente, '%Y-%m-%d')::DATE WHEN regexp_matches(id_paciente, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_paciente, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_paciente IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_paciente IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_paciente AS x, count(*) AS k FROM consultas_raw WHERE id_paciente IS NOT NULL AND CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_medico' AS columna, count(id_medico) AS n, count(CASE WHEN regexp_matches(id_medico, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_medico, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_medico, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_medico, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_medico, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_medico, '%Y-%m-%d')::DATE WHEN regexp_matches(id_medico, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_medico, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_medico IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_medico IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_medico IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_medico IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_medico IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_medico IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_medico AS x, count(*) AS k FROM consultas_raw WHERE id_medico IS NOT NULL AND CASE WHEN regexp_matches(id_medico, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'fecha' AS columna, count(fecha) AS n, count(CASE WHEN regexp_matches(fecha, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(fecha, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(fecha, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(fecha, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(fecha, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE fecha IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE fecha IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE fecha IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE fecha IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE fecha IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE fecha IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT fecha AS x, count(*) AS k FROM consultas_raw WHERE fecha IS NOT NULL AND CASE WHEN regexp_matches(fecha, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'especialidad' AS columna, count(especialidad) AS n, count(CASE WHEN regexp_matches(especialidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(especialidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(especialidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(especialidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(especialidad, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(especialidad, '%Y-%m-%d')::DATE WHEN regexp_matches(especialidad, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(especialidad, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE especialidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE especialidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE especialidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE especialidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE especialidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE especialidad IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT especialidad AS x, count(*) AS k FROM consultas_raw WHERE especialidad IS NOT NULL AND CASE WHEN regexp_matches(especialidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_principal' AS columna, count(diagnostico_principal) AS n, count(CASE WHEN regexp_matches(diagnostico_principal, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(diagnostico_principal, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(diagnostico_principal, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(diagnostico_principal, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(diagnostico_principal, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(diagnostico_principal, '%Y-%m-%d')::DATE WHEN regexp_matches(diagnostico_principal, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(diagnostico_principal, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE diagnostico_principal IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE diagnostico_principal IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE diagnostico_principal IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE diagnostico_principal IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE diagnostico_principal IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE diagnostico_principal IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT diagnostico_principal AS x, count(*) AS k FROM consultas_raw WHERE diagnostico_principal IS NOT NULL AND CASE WHEN regexp_matches(diagnostico_principal, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_secundario' AS columna, count(diagnostico_secundario) AS n, count(CASE WHEN regexp_matches(diagnostico_secundario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(diagnostico_secundario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(diagnostico_secundario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(diagnostico_secundario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(diagnostico_secundario, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(diagnostico_secundario, '%Y-%m-%d')::DATE WHEN regexp_matches(diagnostico_secundario, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(diagnostico_secundario, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE diagnostico_secundario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE diagnostico_secundario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE diagnostico_secundario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE diagnostico_secundario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE diagnostico_secundario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE diagnostico_secundario IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT diagnostico_secundario AS x, count(*) AS k FROM consultas_raw WHERE diagnostico_secundario IS NOT NULL AND CASE WHEN regexp_matches(diagnostico_secundario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'costo' AS columna, count(costo) AS n, count(CASE WHEN regexp_matches(costo, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(costo, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(costo, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(costo, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(costo, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(costo, '%Y-%m-%d')::DATE WHEN regexp_matches(costo, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(costo, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE costo IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE costo IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE costo IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE costo IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE costo IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE costo IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT costo AS x, count(*) AS k FROM consultas_raw WHERE costo IS NOT NULL AND CASE WHEN regexp_matches(costo, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM consultas_raw
UNION ALL
SELECT 'examenes' AS tabla, 'id_examen' AS columna, count(id_examen) AS n, count(CASE WHEN regexp_matches(id_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_examen, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_examen, '%Y-%m-%d')::DATE WHEN regexp_matches(id_examen, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_examen, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_examen IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_examen AS x, count(*) AS k FROM examenes_raw WHERE id_examen IS NOT NULL AND CASE WHEN regexp_matches(id_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'id_consulta' AS columna, count(id_consulta) AS n, count(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_consulta, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_consulta, '%Y-%m-%d')::DATE WHEN regexp_matches(id_consulta, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_consulta, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_consulta IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_consulta AS x, count(*) AS k FROM examenes_raw WHERE id_consulta IS NOT NULL AND CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'fecha_examen' AS columna, count(fecha_examen) AS n, count(CASE WHEN regexp_matches(fecha_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(fecha_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(fecha_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(fecha_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(fecha_examen, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha_examen, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha_examen, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha_examen, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE fecha_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE fecha_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE fecha_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE fecha_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE fecha_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE fecha_examen IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT fecha_examen AS x, count(*) AS k FROM examenes_raw WHERE fecha_examen IS NOT NULL AND CASE WHEN regexp_matches(fecha_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'tipo_examen' AS columna, count(tipo_examen) AS n, count(CASE WHEN regexp_matches(tipo_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(tipo_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(tipo_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(tipo_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(tipo_examen, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(tipo_examen, '%Y-%m-%d')::DATE WHEN regexp_matches(tipo_examen, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(tipo_examen, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE tipo_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE tipo_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE tipo_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE tipo_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE tipo_examen IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE tipo_examen IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT tipo_examen AS x, count(*) AS k FROM examenes_raw WHERE tipo_examen IS NOT NULL AND CASE WHEN regexp_matches(tipo_examen, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'resultado' AS columna, count(resultado) AS n, count(CASE WHEN regexp_matches(resultado, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(resultado, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(resultado, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(resultado, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(resultado, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(resultado, '%Y-%m-%d')::DATE WHEN regexp_matches(resultado, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(resultado, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE resultado IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE resultado IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE resultado IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE resultado IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE resultado IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE resultado IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT resultado AS x, count(*) AS k FROM examenes_raw WHERE resultado IS NOT NULL AND CASE WHEN regexp_matches(resultado, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'unidad' AS columna, count(unidad) AS n, count(CASE WHEN regexp_matches(unidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(unidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(unidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(unidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(unidad, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(unidad, '%Y-%m-%d')::DATE WHEN regexp_matches(unidad, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(unidad, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE unidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE unidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE unidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE unidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE unidad IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE unidad IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT unidad AS x, count(*) AS k FROM examenes_raw WHERE unidad IS NOT NULL AND CASE WHEN regexp_matches(unidad, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'valor_referencia' AS columna, count(valor_referencia) AS n, count(CASE WHEN regexp_matches(valor_referencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(valor_referencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(valor_referencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(valor_referencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(valor_referencia, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(valor_referencia, '%Y-%m-%d')::DATE WHEN regexp_matches(valor_referencia, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(valor_referencia, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE valor_referencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE valor_referencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE valor_referencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE valor_referencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE valor_referencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE valor_referencia IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT valor_referencia AS x, count(*) AS k FROM examenes_raw WHERE valor_referencia IS NOT NULL AND CASE WHEN regexp_matches(valor_referencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'laboratorio' AS columna, count(laboratorio) AS n, count(CASE WHEN regexp_matches(laboratorio, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(laboratorio, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(laboratorio, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(laboratorio, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(laboratorio, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(laboratorio, '%Y-%m-%d')::DATE WHEN regexp_matches(laboratorio, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(laboratorio, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE laboratorio IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE laboratorio IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE laboratorio IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE laboratorio IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE laboratorio IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE laboratorio IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT laboratorio AS x, count(*) AS k FROM examenes_raw WHERE laboratorio IS NOT NULL AND CASE WHEN regexp_matches(laboratorio, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM examenes_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_prescripcion' AS columna, count(id_prescripcion) AS n, count(CASE WHEN regexp_matches(id_prescripcion, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_prescripcion, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_prescripcion, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_prescripcion, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_prescripcion, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_prescripcion, '%Y-%m-%d')::DATE WHEN regexp_matches(id_prescripcion, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_prescripcion, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_prescripcion IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_prescripcion IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_prescripcion IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_prescripcion IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_prescripcion IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_prescripcion IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_prescripcion AS x, count(*) AS k FROM medicamentos_raw WHERE id_prescripcion IS NOT NULL AND CASE WHEN regexp_matches(id_prescripcion, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_consulta' AS columna, count(id_consulta) AS n, count(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(id_consulta, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(id_consulta, '%Y-%m-%d')::DATE WHEN regexp_matches(id_consulta, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(id_consulta, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE id_consulta IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE id_consulta IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT id_consulta AS x, count(*) AS k FROM medicamentos_raw WHERE id_consulta IS NOT NULL AND CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'medicamento' AS columna, count(medicamento) AS n, count(CASE WHEN regexp_matches(medicamento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(medicamento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(medicamento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(medicamento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(medicamento, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(medicamento, '%Y-%m-%d')::DATE WHEN regexp_matches(medicamento, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(medicamento, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE medicamento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE medicamento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE medicamento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE medicamento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE medicamento IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE medicamento IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT medicamento AS x, count(*) AS k FROM medicamentos_raw WHERE medicamento IS NOT NULL AND CASE WHEN regexp_matches(medicamento, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'dosis' AS columna, count(dosis) AS n, count(CASE WHEN regexp_matches(dosis, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(dosis, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(dosis, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(dosis, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(dosis, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(dosis, '%Y-%m-%d')::DATE WHEN regexp_matches(dosis, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(dosis, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE dosis IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE dosis IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE dosis IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE dosis IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE dosis IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE dosis IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT dosis AS x, count(*) AS k FROM medicamentos_raw WHERE dosis IS NOT NULL AND CASE WHEN regexp_matches(dosis, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'frecuencia' AS columna, count(frecuencia) AS n, count(CASE WHEN regexp_matches(frecuencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(frecuencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(frecuencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(frecuencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(frecuencia, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(frecuencia, '%Y-%m-%d')::DATE WHEN regexp_matches(frecuencia, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(frecuencia, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE frecuencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE frecuencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE frecuencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE frecuencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE frecuencia IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE frecuencia IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT frecuencia AS x, count(*) AS k FROM medicamentos_raw WHERE frecuencia IS NOT NULL AND CASE WHEN regexp_matches(frecuencia, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'duracion_dias' AS columna, count(duracion_dias) AS n, count(CASE WHEN regexp_matches(duracion_dias, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(duracion_dias, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(duracion_dias, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(duracion_dias, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(duracion_dias, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(duracion_dias, '%Y-%m-%d')::DATE WHEN regexp_matches(duracion_dias, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(duracion_dias, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE duracion_dias IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE duracion_dias IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE duracion_dias IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE duracion_dias IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE duracion_dias IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE duracion_dias IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT duracion_dias AS x, count(*) AS k FROM medicamentos_raw WHERE duracion_dias IS NOT NULL AND CASE WHEN regexp_matches(duracion_dias, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'costo_unitario' AS columna, count(costo_unitario) AS n, count(CASE WHEN regexp_matches(costo_unitario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS n_num,
  coalesce(bool_and(CASE WHEN regexp_matches(costo_unitario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_matches(costo_unitario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)) FILTER (WHERE CASE WHEN regexp_matches(costo_unitario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NOT NULL), true) AS whole, count(CASE WHEN regexp_matches(costo_unitario, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(costo_unitario, '%Y-%m-%d')::DATE WHEN regexp_matches(costo_unitario, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(costo_unitario, '%d/%m/%Y')::DATE END) AS n_date,
  count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS n_norm, (coalesce(bool_and(lower(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'false')) FILTER (WHERE costo_unitario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('si', 'no')) FILTER (WHERE costo_unitario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('sí', 'no')) FILTER (WHERE costo_unitario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('1', '0')) FILTER (WHERE costo_unitario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('yes', 'no')) FILTER (WHERE costo_unitario IS NOT NULL), false) OR coalesce(bool_and(lower(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('activo', 'inactivo')) FILTER (WHERE costo_unitario IS NOT NULL), false)) AS is_bool,
  (SELECT list(x ORDER BY k DESC, x) FROM (SELECT costo_unitario AS x, count(*) AS k FROM medicamentos_raw WHERE costo_unitario IS NOT NULL AND CASE WHEN regexp_matches(costo_unitario, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL GROUP BY 1 ORDER BY k DESC, x LIMIT 3)) AS ex
FROM medicamentos_raw
)
SELECT tabla, columna, CASE WHEN whole THEN 'INT' ELSE 'FLOAT' END AS sugerencia, (n - n_num)::BIGINT AS no_convertibles, coalesce(ex, []::VARCHAR[]) AS ejemplos, NULL::BIGINT AS distintos FROM st WHERE n > 0 AND n_num::DOUBLE / n >= 0.9
UNION ALL SELECT tabla, columna, 'DATETIME', NULL, NULL, NULL FROM st WHERE n > 0 AND n_num::DOUBLE / n < 0.9 AND n_date::DOUBLE / n >= 0.85
UNION ALL SELECT tabla, columna, 'CATEGORY', NULL, NULL, n_norm::BIGINT FROM st WHERE n > 30 AND n_norm <= 20
UNION ALL SELECT tabla, columna, 'BOOLEAN', NULL, NULL, NULL FROM st WHERE n > 0 AND is_bool
