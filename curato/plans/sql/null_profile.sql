-- Nulls and blank texts per raw column, most affected first.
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
all_cols AS (
SELECT 'pacientes' AS tabla, 'id_paciente' AS columna, count(*) FILTER (WHERE id_paciente IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_paciente IS NOT NULL AND regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM pacientes_raw) AS _rows FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'fecha_nacimiento' AS columna, count(*) FILTER (WHERE fecha_nacimiento IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE fecha_nacimiento IS NOT NULL AND regexp_replace(fecha_nacimiento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM pacientes_raw) AS _rows FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'genero' AS columna, count(*) FILTER (WHERE genero IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE genero IS NOT NULL AND regexp_replace(genero, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM pacientes_raw) AS _rows FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'prevision' AS columna, count(*) FILTER (WHERE prevision IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE prevision IS NOT NULL AND regexp_replace(prevision, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM pacientes_raw) AS _rows FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'comuna' AS columna, count(*) FILTER (WHERE comuna IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE comuna IS NOT NULL AND regexp_replace(comuna, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM pacientes_raw) AS _rows FROM pacientes_raw
UNION ALL
SELECT 'pacientes' AS tabla, 'telefono' AS columna, count(*) FILTER (WHERE telefono IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE telefono IS NOT NULL AND regexp_replace(telefono, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM pacientes_raw) AS _rows FROM pacientes_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_consulta' AS columna, count(*) FILTER (WHERE id_consulta IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_consulta IS NOT NULL AND regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_paciente' AS columna, count(*) FILTER (WHERE id_paciente IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_paciente IS NOT NULL AND regexp_replace(id_paciente, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'id_medico' AS columna, count(*) FILTER (WHERE id_medico IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_medico IS NOT NULL AND regexp_replace(id_medico, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'fecha' AS columna, count(*) FILTER (WHERE fecha IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE fecha IS NOT NULL AND regexp_replace(fecha, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'especialidad' AS columna, count(*) FILTER (WHERE especialidad IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE especialidad IS NOT NULL AND regexp_replace(especialidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_principal' AS columna, count(*) FILTER (WHERE diagnostico_principal IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE diagnostico_principal IS NOT NULL AND regexp_replace(diagnostico_principal, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_secundario' AS columna, count(*) FILTER (WHERE diagnostico_secundario IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE diagnostico_secundario IS NOT NULL AND regexp_replace(diagnostico_secundario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'consultas' AS tabla, 'costo' AS columna, count(*) FILTER (WHERE costo IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE costo IS NOT NULL AND regexp_replace(costo, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM consultas_raw) AS _rows FROM consultas_raw
UNION ALL
SELECT 'examenes' AS tabla, 'id_examen' AS columna, count(*) FILTER (WHERE id_examen IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_examen IS NOT NULL AND regexp_replace(id_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'id_consulta' AS columna, count(*) FILTER (WHERE id_consulta IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_consulta IS NOT NULL AND regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'fecha_examen' AS columna, count(*) FILTER (WHERE fecha_examen IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE fecha_examen IS NOT NULL AND regexp_replace(fecha_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'tipo_examen' AS columna, count(*) FILTER (WHERE tipo_examen IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE tipo_examen IS NOT NULL AND regexp_replace(tipo_examen, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'resultado' AS columna, count(*) FILTER (WHERE resultado IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE resultado IS NOT NULL AND regexp_replace(resultado, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'unidad' AS columna, count(*) FILTER (WHERE unidad IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE unidad IS NOT NULL AND regexp_replace(unidad, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'valor_referencia' AS columna, count(*) FILTER (WHERE valor_referencia IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE valor_referencia IS NOT NULL AND regexp_replace(valor_referencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'examenes' AS tabla, 'laboratorio' AS columna, count(*) FILTER (WHERE laboratorio IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE laboratorio IS NOT NULL AND regexp_replace(laboratorio, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM examenes_raw) AS _rows FROM examenes_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_prescripcion' AS columna, count(*) FILTER (WHERE id_prescripcion IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_prescripcion IS NOT NULL AND regexp_replace(id_prescripcion, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_consulta' AS columna, count(*) FILTER (WHERE id_consulta IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE id_consulta IS NOT NULL AND regexp_replace(id_consulta, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'medicamento' AS columna, count(*) FILTER (WHERE medicamento IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE medicamento IS NOT NULL AND regexp_replace(medicamento, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'dosis' AS columna, count(*) FILTER (WHERE dosis IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE dosis IS NOT NULL AND regexp_replace(dosis, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'frecuencia' AS columna, count(*) FILTER (WHERE frecuencia IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE frecuencia IS NOT NULL AND regexp_replace(frecuencia, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'duracion_dias' AS columna, count(*) FILTER (WHERE duracion_dias IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE duracion_dias IS NOT NULL AND regexp_replace(duracion_dias, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
UNION ALL
SELECT 'medicamentos' AS tabla, 'costo_unitario' AS columna, count(*) FILTER (WHERE costo_unitario IS NULL)::BIGINT AS nulos, count(*) FILTER (WHERE costo_unitario IS NOT NULL AND regexp_replace(costo_unitario, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS vacios, (SELECT count(*) FROM medicamentos_raw) AS _rows FROM medicamentos_raw
)
SELECT tabla, columna, nulos, vacios, nulos + vacios AS total, round_even((100.0 * (nulos + vacios) / _rows) * 100, 0) / 100 AS pct FROM all_cols WHERE nulos + vacios > 0 ORDER BY total DESC, tabla, columna
