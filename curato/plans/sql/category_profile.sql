-- Distinct raw and normalised values per raw text column.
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
)
SELECT 'pacientes' AS tabla, 'id_paciente' AS columna, count(DISTINCT id_paciente)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_paciente LIKE ' %' OR id_paciente LIKE '% '), false) AS espacios_borde, count(DISTINCT id_paciente) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'fecha_nacimiento' AS columna, count(DISTINCT fecha_nacimiento)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(fecha_nacimiento LIKE ' %' OR fecha_nacimiento LIKE '% '), false) AS espacios_borde, count(DISTINCT fecha_nacimiento) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'genero' AS columna, count(DISTINCT genero)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(genero LIKE ' %' OR genero LIKE '% '), false) AS espacios_borde, count(DISTINCT genero) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'prevision' AS columna, count(DISTINCT prevision)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(prevision LIKE ' %' OR prevision LIKE '% '), false) AS espacios_borde, count(DISTINCT prevision) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'comuna' AS columna, count(DISTINCT comuna)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(comuna LIKE ' %' OR comuna LIKE '% '), false) AS espacios_borde, count(DISTINCT comuna) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'telefono' AS columna, count(DISTINCT telefono)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(telefono LIKE ' %' OR telefono LIKE '% '), false) AS espacios_borde, count(DISTINCT telefono) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM pacientes_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_consulta' AS columna, count(DISTINCT id_consulta)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_consulta LIKE ' %' OR id_consulta LIKE '% '), false) AS espacios_borde, count(DISTINCT id_consulta) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_paciente' AS columna, count(DISTINCT id_paciente)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_paciente LIKE ' %' OR id_paciente LIKE '% '), false) AS espacios_borde, count(DISTINCT id_paciente) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_medico' AS columna, count(DISTINCT id_medico)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_medico LIKE ' %' OR id_medico LIKE '% '), false) AS espacios_borde, count(DISTINCT id_medico) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'fecha' AS columna, count(DISTINCT fecha)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(fecha LIKE ' %' OR fecha LIKE '% '), false) AS espacios_borde, count(DISTINCT fecha) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'especialidad' AS columna, count(DISTINCT especialidad)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(especialidad LIKE ' %' OR especialidad LIKE '% '), false) AS espacios_borde, count(DISTINCT especialidad) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_principal' AS columna, count(DISTINCT diagnostico_principal)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(diagnostico_principal LIKE ' %' OR diagnostico_principal LIKE '% '), false) AS espacios_borde, count(DISTINCT diagnostico_principal) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_secundario' AS columna, count(DISTINCT diagnostico_secundario)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(diagnostico_secundario LIKE ' %' OR diagnostico_secundario LIKE '% '), false) AS espacios_borde, count(DISTINCT diagnostico_secundario) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'costo' AS columna, count(DISTINCT costo)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(costo LIKE ' %' OR costo LIKE '% '), false) AS espacios_borde, count(DISTINCT costo) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM consultas_raw
UNION ALL
SELECT 'examenes' AS tabla, 'id_examen' AS columna, count(DISTINCT id_examen)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_examen LIKE ' %' OR id_examen LIKE '% '), false) AS espacios_borde, count(DISTINCT id_examen) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'id_consulta' AS columna, count(DISTINCT id_consulta)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_consulta LIKE ' %' OR id_consulta LIKE '% '), false) AS espacios_borde, count(DISTINCT id_consulta) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'fecha_examen' AS columna, count(DISTINCT fecha_examen)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(fecha_examen LIKE ' %' OR fecha_examen LIKE '% '), false) AS espacios_borde, count(DISTINCT fecha_examen) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'tipo_examen' AS columna, count(DISTINCT tipo_examen)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(tipo_examen LIKE ' %' OR tipo_examen LIKE '% '), false) AS espacios_borde, count(DISTINCT tipo_examen) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'resultado' AS columna, count(DISTINCT resultado)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(resultado LIKE ' %' OR resultado LIKE '% '), false) AS espacios_borde, count(DISTINCT resultado) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'unidad' AS columna, count(DISTINCT unidad)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(unidad LIKE ' %' OR unidad LIKE '% '), false) AS espacios_borde, count(DISTINCT unidad) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'valor_referencia' AS columna, count(DISTINCT valor_referencia)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(valor_referencia LIKE ' %' OR valor_referencia LIKE '% '), false) AS espacios_borde, count(DISTINCT valor_referencia) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'laboratorio' AS columna, count(DISTINCT laboratorio)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(laboratorio LIKE ' %' OR laboratorio LIKE '% '), false) AS espacios_borde, count(DISTINCT laboratorio) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM examenes_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_prescripcion' AS columna, count(DISTINCT id_prescripcion)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_prescripcion LIKE ' %' OR id_prescripcion LIKE '% '), false) AS espacios_borde, count(DISTINCT id_prescripcion) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_consulta' AS columna, count(DISTINCT id_consulta)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(id_consulta LIKE ' %' OR id_consulta LIKE '% '), false) AS espacios_borde, count(DISTINCT id_consulta) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'medicamento' AS columna, count(DISTINCT medicamento)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(medicamento LIKE ' %' OR medicamento LIKE '% '), false) AS espacios_borde, count(DISTINCT medicamento) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'dosis' AS columna, count(DISTINCT dosis)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(dosis LIKE ' %' OR dosis LIKE '% '), false) AS espacios_borde, count(DISTINCT dosis) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'frecuencia' AS columna, count(DISTINCT frecuencia)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(frecuencia LIKE ' %' OR frecuencia LIKE '% '), false) AS espacios_borde, count(DISTINCT frecuencia) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'duracion_dias' AS columna, count(DISTINCT duracion_dias)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(duracion_dias LIKE ' %' OR duracion_dias LIKE '% '), false) AS espacios_borde, count(DISTINCT duracion_dias) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'costo_unitario' AS columna, count(DISTINCT costo_unitario)::BIGINT AS distintos_crudo, count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''))::BIGINT AS distintos_normalizados,
  coalesce(bool_or(costo_unitario LIKE ' %' OR costo_unitario LIKE '% '), false) AS espacios_borde, count(DISTINCT costo_unitario) <> count(DISTINCT array_to_string(list_transform(regexp_extract_all(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '')) AS inconsistente FROM medicamentos_raw
