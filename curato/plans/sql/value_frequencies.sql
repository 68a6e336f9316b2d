-- Frequencies of normalised values per raw text column.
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
f AS (
SELECT 'pacientes' AS tabla, 'id_paciente' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM pacientes_raw) AS n_rows, (SELECT count(DISTINCT id_paciente) FROM pacientes_raw) AS d
  FROM pacientes_raw WHERE id_paciente IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'pacientes' AS tabla, 'fecha_nacimiento' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM pacientes_raw) AS n_rows, (SELECT count(DISTINCT fecha_nacimiento) FROM pacientes_raw) AS d
  FROM pacientes_raw WHERE fecha_nacimiento IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'pacientes' AS tabla, 'genero' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM pacientes_raw) AS n_rows, (SELECT count(DISTINCT genero) FROM pacientes_raw) AS d
  FROM pacientes_raw WHERE genero IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'pacientes' AS tabla, 'prevision' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM pacientes_raw) AS n_rows, (SELECT count(DISTINCT prevision) FROM pacientes_raw) AS d
  FROM pacientes_raw WHERE prevision IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'pacientes' AS tabla, 'comuna' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM pacientes_raw) AS n_rows, (SELECT count(DISTINCT comuna) FROM pacientes_raw) AS d
  FROM pacientes_raw WHERE comuna IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'pacientes' AS tabla, 'telefono' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM pacientes_raw) AS n_rows, (SELECT count(DISTINCT telefono) FROM pacientes_raw) AS d
  FROM pacientes_raw WHERE telefono IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'id_consulta' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT id_consulta) FROM consultas_raw) AS d
  FROM consultas_raw WHERE id_consulta IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'id_paciente' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT id_paciente) FROM consultas_raw) AS d
  FROM consultas_raw WHERE id_paciente IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'id_medico' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT id_medico) FROM consultas_raw) AS d
  FROM consultas_raw WHERE id_medico IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'fecha' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT fecha) FROM consultas_raw) AS d
  FROM consultas_raw WHERE fecha IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'especialidad' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT especialidad) FROM consultas_raw) AS d
  FROM consultas_raw WHERE especialidad IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_principal' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT diagnostico_principal) FROM consultas_raw) AS d
  FROM consultas_raw WHERE diagnostico_principal IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_secundario' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT diagnostico_secundario) FROM consultas_raw) AS d
  FROM consultas_raw WHERE diagnostico_secundario IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'consultas' AS tabla, 'costo' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM consultas_raw) AS n_rows, (SELECT count(DISTINCT costo) FROM consultas_raw) AS d
  FROM consultas_raw WHERE costo IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'id_examen' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT id_examen) FROM examenes_raw) AS d
  FROM examenes_raw WHERE id_examen IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'id_consulta' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT id_consulta) FROM examenes_raw) AS d
  FROM examenes_raw WHERE id_consulta IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'fecha_examen' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT fecha_examen) FROM examenes_raw) AS d
  FROM examenes_raw WHERE fecha_examen IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'tipo_examen' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT tipo_examen) FROM examenes_raw) AS d
  FROM examenes_raw WHERE tipo_examen IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'resultado' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT resultado) FROM examenes_raw) AS d
  FROM examenes_raw WHERE resultado IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'unidad' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT unidad) FROM examenes_raw) AS d
  FROM examenes_raw WHERE unidad IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'valor_referencia' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT valor_referencia) FROM examenes_raw) AS d
  FROM examenes_raw WHERE valor_referencia IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'examenes' AS tabla, 'laboratorio' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM examenes_raw) AS n_rows, (SELECT count(DISTINCT laboratorio) FROM examenes_raw) AS d
  FROM examenes_raw WHERE laboratorio IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_prescripcion' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT id_prescripcion) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE id_prescripcion IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_consulta' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT id_consulta) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE id_consulta IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'medicamento' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT medicamento) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE medicamento IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'dosis' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT dosis) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE dosis IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'frecuencia' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT frecuencia) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE frecuencia IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'duracion_dias' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT duracion_dias) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE duracion_dias IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'medicamentos' AS tabla, 'costo_unitario' AS columna, array_to_string(list_transform(regexp_extract_all(regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS valor, count(*) AS conteo, (SELECT count(*) FROM medicamentos_raw) AS n_rows, (SELECT count(DISTINCT costo_unitario) FROM medicamentos_raw) AS d
  FROM medicamentos_raw WHERE costo_unitario IS NOT NULL GROUP BY 3
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tabla, columna ORDER BY conteo DESC, valor) AS rango FROM f)
SELECT tabla, columna, valor, conteo::BIGINT AS conteo, round_even((100.0 * conteo / n_rows) * 10, 0) / 10 AS pct, rango::INTEGER AS rango FROM ranked WHERE d <= 30 OR rango <= 10
