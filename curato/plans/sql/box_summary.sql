-- Box-plot numbers of each clean numeric measure.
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
p1 AS (
  SELECT * FROM pacientes_raw WHERE id_paciente IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_paciente ORDER BY cargado_en, archivo, fila) = 1
),
pacientes_clean AS (
  SELECT regexp_replace(id_paciente, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_paciente,
    CASE WHEN regexp_matches(fecha_nacimiento, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha_nacimiento, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha_nacimiento, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha_nacimiento, '%d/%m/%Y')::DATE END AS fecha_nacimiento,
    regexp_replace(coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''), 'Desconocido'), '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS genero,
    regexp_replace(coalesce(array_to_string(list_transform(regexp_extract_all(regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''), 'Desconocido'), '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS prevision,
    regexp_replace(array_to_string(list_transform(regexp_extract_all(regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), ''), '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS comuna,
    regexp_replace(telefono, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS telefono,
    archivo,
    fila,
    cargado_en
  FROM p1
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
v1 AS (
  SELECT * FROM consultas_raw WHERE id_consulta IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_consulta ORDER BY cargado_en, archivo, fila) = 1
),
v2 AS (
  SELECT id_consulta, id_paciente, id_medico, CASE WHEN regexp_matches(fecha, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha, '%d/%m/%Y')::DATE END AS fecha,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS especialidad,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS diagnostico_principal,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS diagnostico_secundario,
    CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(costo, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(costo, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS costo, archivo, fila, cargado_en
  FROM v1
),
v_med AS (SELECT quantile_cont(costo, 0.5) AS m FROM v2),
v3 AS (SELECT v2.* REPLACE (coalesce(v2.costo, v_med.m) AS costo) FROM v2, v_med),
v_q AS (SELECT quantile_cont(costo, 0.25) AS q1, quantile_cont(costo, 0.5) AS m, quantile_cont(costo, 0.75) AS q3 FROM v3),
v4 AS (
  SELECT v3.* REPLACE (
    CASE WHEN costo < q1 - 1.5 * (q3 - q1) OR costo > q3 + 1.5 * (q3 - q1) THEN m ELSE costo END AS costo,
    coalesce(especialidad, 'Desconocido') AS especialidad,
    coalesce(diagnostico_principal, 'Sin diagnóstico') AS diagnostico_principal,
    coalesce(diagnostico_secundario, 'Sin diagnóstico secundario') AS diagnostico_secundario)
  FROM v3, v_q
),
patient_keys AS (SELECT DISTINCT CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS k FROM pacientes_clean),
consultas_clean AS (
  SELECT regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_consulta, regexp_replace(id_paciente, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_paciente, regexp_replace(id_medico, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_medico, fecha, regexp_replace(especialidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS especialidad, regexp_replace(diagnostico_principal, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS diagnostico_principal, regexp_replace(diagnostico_secundario, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS diagnostico_secundario, costo, archivo, fila, cargado_en
  FROM v4 WHERE CASE WHEN regexp_matches(id_paciente, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IN (SELECT k FROM patient_keys WHERE k IS NOT NULL)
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
e1 AS (
  SELECT * FROM examenes_raw WHERE id_examen IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_examen ORDER BY cargado_en, archivo, fila) = 1
),
e2 AS (
  SELECT id_examen, id_consulta, CASE WHEN regexp_matches(fecha_examen, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(fecha_examen, '%Y-%m-%d')::DATE WHEN regexp_matches(fecha_examen, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(fecha_examen, '%d/%m/%Y')::DATE END AS fecha_examen,
    CASE WHEN upper(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('TAC','PCR','ECG') THEN upper(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS tipo_examen,
    CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(resultado, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(resultado, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS resultado, regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS unidad, valor_referencia, array_to_string(list_transform(regexp_extract_all(regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS laboratorio,
    archivo, fila, cargado_en,
    CASE WHEN regexp_matches(string_split(valor_referencia, '-')[1], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(string_split(valor_referencia, '-')[1], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS val_ref_min, CASE WHEN regexp_matches(string_split(valor_referencia, '-')[2], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(string_split(valor_referencia, '-')[2], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS val_ref_max
  FROM e1
),
e_med AS (SELECT quantile_cont(resultado, 0.5) AS m FROM e2),
e3 AS (SELECT e2.* REPLACE (coalesce(e2.resultado, e_med.m) AS resultado) FROM e2, e_med),
e_q AS (SELECT quantile_cont(resultado, 0.25) AS q1, quantile_cont(resultado, 0.5) AS m, quantile_cont(resultado, 0.75) AS q3 FROM e3),
e4 AS (
  SELECT e3.* REPLACE (
    CASE WHEN resultado < q1 - 1.5 * (q3 - q1) OR resultado > q3 + 1.5 * (q3 - q1) THEN m ELSE resultado END AS resultado,
    coalesce(tipo_examen, 'Desconocido') AS tipo_examen, coalesce(laboratorio, 'Desconocido') AS laboratorio)
  FROM e3, e_q
),
visit_keys AS (SELECT DISTINCT CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS k FROM consultas_clean),
examenes_clean AS (
  SELECT regexp_replace(id_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_examen, regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_consulta, fecha_examen, regexp_replace(tipo_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS tipo_examen, resultado, regexp_replace(unidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS unidad, regexp_replace(valor_referencia, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS valor_referencia, regexp_replace(laboratorio, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS laboratorio, archivo, fila, cargado_en, val_ref_min, val_ref_max
  FROM e4 WHERE CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IN (SELECT k FROM visit_keys WHERE k IS NOT NULL)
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
m1 AS (
  SELECT * FROM medicamentos_raw WHERE id_prescripcion IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_prescripcion ORDER BY cargado_en, archivo, fila) = 1
),
m2 AS (
  SELECT id_prescripcion, id_consulta, array_to_string(list_transform(regexp_extract_all(regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS medicamento, dosis, frecuencia,
    CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(duracion_dias, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(duracion_dias, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS duracion_dias, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(costo_unitario, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(costo_unitario, '[$~]', '', 'g'), '(?i)\s*aprox', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS costo_unitario, archivo, fila, cargado_en,
    TRY_CAST(NULLIF(regexp_extract(dosis, '(?i)(\d+\.?\d*)\s*(mg|g|ml)', 1), '') AS DOUBLE) AS dosis_valor,
    NULLIF(lower(regexp_extract(dosis, '(?i)(\d+\.?\d*)\s*(mg|g|ml)', 2)), '') AS dosis_unidad
  FROM m1
),
m_med AS (SELECT quantile_cont(duracion_dias, 0.5) AS md, quantile_cont(costo_unitario, 0.5) AS mc FROM m2),
m3 AS (SELECT m2.* REPLACE (coalesce(m2.duracion_dias, md) AS duracion_dias, coalesce(m2.costo_unitario, mc) AS costo_unitario,
    coalesce(medicamento, 'Desconocido') AS medicamento, coalesce(frecuencia, 'Desconocido') AS frecuencia) FROM m2, m_med),
medicamentos_clean AS (
  SELECT regexp_replace(id_prescripcion, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_prescripcion, regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS id_consulta, regexp_replace(medicamento, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS medicamento, regexp_replace(dosis, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS dosis, regexp_replace(frecuencia, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS frecuencia, duracion_dias, costo_unitario, archivo, fila, cargado_en, dosis_valor, regexp_replace(dosis_unidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS dosis_unidad
  FROM m3 WHERE CASE WHEN regexp_matches(id_consulta, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END IN (SELECT k FROM visit_keys WHERE k IS NOT NULL)
),
vals AS (
  SELECT 'consultas' AS tabla, 'costo' AS columna, costo AS x FROM consultas_clean
  UNION ALL SELECT 'examenes', 'resultado', resultado FROM examenes_clean
  UNION ALL SELECT 'medicamentos', 'costo_unitario', costo_unitario FROM medicamentos_clean
  UNION ALL SELECT 'medicamentos', 'duracion_dias', duracion_dias FROM medicamentos_clean
),
q AS (SELECT tabla, columna, count(x)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3 FROM vals GROUP BY ALL),
w AS (SELECT q.*, (SELECT min(x) FROM vals v WHERE v.tabla = q.tabla AND v.columna = q.columna AND x >= q1 - 1.5 * (q3 - q1)) AS bigote_inf,
  (SELECT max(x) FROM vals v WHERE v.tabla = q.tabla AND v.columna = q.columna AND x <= q3 + 1.5 * (q3 - q1)) AS bigote_sup FROM q)
SELECT w.*, (SELECT count(*) FROM vals v WHERE v.tabla = w.tabla AND v.columna = w.columna AND (x < bigote_inf OR x > bigote_sup))::BIGINT AS fuera FROM w
