-- Spacing, case and unusual-character counts per raw text column.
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
SELECT 'pacientes' AS tabla, 'id_paciente' AS columna, (count(*) FILTER (WHERE id_paciente LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_paciente LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_paciente LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_paciente <> upper(id_paciente) AND id_paciente = lower(id_paciente))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_paciente, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente))) > 0 AND count(*) FILTER (WHERE (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente))) < count(id_paciente) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_paciente AS x, cargado_en, archivo, fila FROM pacientes_raw WHERE id_paciente LIKE ' %' OR id_paciente LIKE '% ' OR (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM pacientes_raw WHERE id_paciente IS NOT NULL HAVING count(id_paciente) > 0
UNION ALL
SELECT 'pacientes' AS tabla, 'fecha_nacimiento' AS columna, (count(*) FILTER (WHERE fecha_nacimiento LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE fecha_nacimiento LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE fecha_nacimiento LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (fecha_nacimiento <> lower(fecha_nacimiento) AND fecha_nacimiento = upper(fecha_nacimiento))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (fecha_nacimiento <> upper(fecha_nacimiento) AND fecha_nacimiento = lower(fecha_nacimiento))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(fecha_nacimiento, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (fecha_nacimiento <> lower(fecha_nacimiento) AND fecha_nacimiento = upper(fecha_nacimiento))) > 0 AND count(*) FILTER (WHERE (fecha_nacimiento <> lower(fecha_nacimiento) AND fecha_nacimiento = upper(fecha_nacimiento))) < count(fecha_nacimiento) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT fecha_nacimiento AS x, cargado_en, archivo, fila FROM pacientes_raw WHERE fecha_nacimiento LIKE ' %' OR fecha_nacimiento LIKE '% ' OR (fecha_nacimiento <> lower(fecha_nacimiento) AND fecha_nacimiento = upper(fecha_nacimiento)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM pacientes_raw WHERE fecha_nacimiento IS NOT NULL HAVING count(fecha_nacimiento) > 0
UNION ALL
SELECT 'pacientes' AS tabla, 'genero' AS columna, (count(*) FILTER (WHERE genero LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE genero LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE genero LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (genero <> lower(genero) AND genero = upper(genero))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (genero <> upper(genero) AND genero = lower(genero))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(genero, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (genero <> lower(genero) AND genero = upper(genero))) > 0 AND count(*) FILTER (WHERE (genero <> lower(genero) AND genero = upper(genero))) < count(genero) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT genero AS x, cargado_en, archivo, fila FROM pacientes_raw WHERE genero LIKE ' %' OR genero LIKE '% ' OR (genero <> lower(genero) AND genero = upper(genero)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM pacientes_raw WHERE genero IS NOT NULL HAVING count(genero) > 0
UNION ALL
SELECT 'pacientes' AS tabla, 'prevision' AS columna, (count(*) FILTER (WHERE prevision LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE prevision LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE prevision LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (prevision <> lower(prevision) AND prevision = upper(prevision))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (prevision <> upper(prevision) AND prevision = lower(prevision))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(prevision, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (prevision <> lower(prevision) AND prevision = upper(prevision))) > 0 AND count(*) FILTER (WHERE (prevision <> lower(prevision) AND prevision = upper(prevision))) < count(prevision) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT prevision AS x, cargado_en, archivo, fila FROM pacientes_raw WHERE prevision LIKE ' %' OR prevision LIKE '% ' OR (prevision <> lower(prevision) AND prevision = upper(prevision)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM pacientes_raw WHERE prevision IS NOT NULL HAVING count(prevision) > 0
UNION ALL
SELECT 'pacientes' AS tabla, 'comuna' AS columna, (count(*) FILTER (WHERE comuna LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE comuna LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE comuna LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (comuna <> lower(comuna) AND comuna = upper(comuna))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (comuna <> upper(comuna) AND comuna = lower(comuna))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(comuna, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (comuna <> lower(comuna) AND comuna = upper(comuna))) > 0 AND count(*) FILTER (WHERE (comuna <> lower(comuna) AND comuna = upper(comuna))) < count(comuna) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT comuna AS x, cargado_en, archivo, fila FROM pacientes_raw WHERE comuna LIKE ' %' OR comuna LIKE '% ' OR (comuna <> lower(comuna) AND comuna = upper(comuna)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM pacientes_raw WHERE comuna IS NOT NULL HAVING count(comuna) > 0
UNION ALL
SELECT 'pacientes' AS tabla, 'telefono' AS columna, (count(*) FILTER (WHERE telefono LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE telefono LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE telefono LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (telefono <> lower(telefono) AND telefono = upper(telefono))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (telefono <> upper(telefono) AND telefono = lower(telefono))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(telefono, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (telefono <> lower(telefono) AND telefono = upper(telefono))) > 0 AND count(*) FILTER (WHERE (telefono <> lower(telefono) AND telefono = upper(telefono))) < count(telefono) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT telefono AS x, cargado_en, archivo, fila FROM pacientes_raw WHERE telefono LIKE ' %' OR telefono LIKE '% ' OR (telefono <> lower(telefono) AND telefono = upper(telefono)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM pacientes_raw WHERE telefono IS NOT NULL HAVING count(telefono) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'id_consulta' AS columna, (count(*) FILTER (WHERE id_consulta LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_consulta LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_consulta LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_consulta <> upper(id_consulta) AND id_consulta = lower(id_consulta))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_consulta, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))) > 0 AND count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))) < count(id_consulta) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_consulta AS x, cargado_en, archivo, fila FROM consultas_raw WHERE id_consulta LIKE ' %' OR id_consulta LIKE '% ' OR (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE id_consulta IS NOT NULL HAVING count(id_consulta) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'id_paciente' AS columna, (count(*) FILTER (WHERE id_paciente LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_paciente LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_paciente LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_paciente <> upper(id_paciente) AND id_paciente = lower(id_paciente))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_paciente, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente))) > 0 AND count(*) FILTER (WHERE (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente))) < count(id_paciente) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_paciente AS x, cargado_en, archivo, fila FROM consultas_raw WHERE id_paciente LIKE ' %' OR id_paciente LIKE '% ' OR (id_paciente <> lower(id_paciente) AND id_paciente = upper(id_paciente)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE id_paciente IS NOT NULL HAVING count(id_paciente) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'id_medico' AS columna, (count(*) FILTER (WHERE id_medico LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_medico LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_medico LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_medico <> lower(id_medico) AND id_medico = upper(id_medico))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_medico <> upper(id_medico) AND id_medico = lower(id_medico))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_medico, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_medico <> lower(id_medico) AND id_medico = upper(id_medico))) > 0 AND count(*) FILTER (WHERE (id_medico <> lower(id_medico) AND id_medico = upper(id_medico))) < count(id_medico) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_medico AS x, cargado_en, archivo, fila FROM consultas_raw WHERE id_medico LIKE ' %' OR id_medico LIKE '% ' OR (id_medico <> lower(id_medico) AND id_medico = upper(id_medico)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE id_medico IS NOT NULL HAVING count(id_medico) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'fecha' AS columna, (count(*) FILTER (WHERE fecha LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE fecha LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE fecha LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (fecha <> lower(fecha) AND fecha = upper(fecha))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (fecha <> upper(fecha) AND fecha = lower(fecha))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(fecha, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (fecha <> lower(fecha) AND fecha = upper(fecha))) > 0 AND count(*) FILTER (WHERE (fecha <> lower(fecha) AND fecha = upper(fecha))) < count(fecha) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT fecha AS x, cargado_en, archivo, fila FROM consultas_raw WHERE fecha LIKE ' %' OR fecha LIKE '% ' OR (fecha <> lower(fecha) AND fecha = upper(fecha)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE fecha IS NOT NULL HAVING count(fecha) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'especialidad' AS columna, (count(*) FILTER (WHERE especialidad LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE especialidad LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE especialidad LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (especialidad <> lower(especialidad) AND especialidad = upper(especialidad))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (especialidad <> upper(especialidad) AND especialidad = lower(especialidad))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(especialidad, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (especialidad <> lower(especialidad) AND especialidad = upper(especialidad))) > 0 AND count(*) FILTER (WHERE (especialidad <> lower(especialidad) AND especialidad = upper(especialidad))) < count(especialidad) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT especialidad AS x, cargado_en, archivo, fila FROM consultas_raw WHERE especialidad LIKE ' %' OR especialidad LIKE '% ' OR (especialidad <> lower(especialidad) AND especialidad = upper(especialidad)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE especialidad IS NOT NULL HAVING count(especialidad) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_principal' AS columna, (count(*) FILTER (WHERE diagnostico_principal LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE diagnostico_principal LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE diagnostico_principal LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (diagnostico_principal <> lower(diagnostico_principal) AND diagnostico_principal = upper(diagnostico_principal))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (diagnostico_principal <> upper(diagnostico_principal) AND diagnostico_principal = lower(diagnostico_principal))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(diagnostico_principal, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (diagnostico_principal <> lower(diagnostico_principal) AND diagnostico_principal = upper(diagnostico_principal))) > 0 AND count(*) FILTER (WHERE (diagnostico_principal <> lower(diagnostico_principal) AND diagnostico_principal = upper(diagnostico_principal))) < count(diagnostico_principal) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT diagnostico_principal AS x, cargado_en, archivo, fila FROM consultas_raw WHERE diagnostico_principal LIKE ' %' OR diagnostico_principal LIKE '% ' OR (diagnostico_principal <> lower(diagnostico_principal) AND diagnostico_principal = upper(diagnostico_principal)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE diagnostico_principal IS NOT NULL HAVING count(diagnostico_principal) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'diagnostico_secundario' AS columna, (count(*) FILTER (WHERE diagnostico_secundario LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE diagnostico_secundario LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE diagnostico_secundario LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (diagnostico_secundario <> lower(diagnostico_secundario) AND diagnostico_secundario = upper(diagnostico_secundario))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (diagnostico_secundario <> upper(diagnostico_secundario) AND diagnostico_secundario = lower(diagnostico_secundario))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(diagnostico_secundario, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (diagnostico_secundario <> lower(diagnostico_secundario) AND diagnostico_secundario = upper(diagnostico_secundario))) > 0 AND count(*) FILTER (WHERE (diagnostico_secundario <> lower(diagnostico_secundario) AND diagnostico_secundario = upper(diagnostico_secundario))) < count(diagnostico_secundario) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT diagnostico_secundario AS x, cargado_en, archivo, fila FROM consultas_raw WHERE diagnostico_secundario LIKE ' %' OR diagnostico_secundario LIKE '% ' OR (diagnostico_secundario <> lower(diagnostico_secundario) AND diagnostico_secundario = upper(diagnostico_secundario)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE diagnostico_secundario IS NOT NULL HAVING count(diagnostico_secundario) > 0
UNION ALL
SELECT 'consultas' AS tabla, 'costo' AS columna, (count(*) FILTER (WHERE costo LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE costo LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE costo LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (costo <> lower(costo) AND costo = upper(costo))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (costo <> upper(costo) AND costo = lower(costo))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(costo, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (costo <> lower(costo) AND costo = upper(costo))) > 0 AND count(*) FILTER (WHERE (costo <> lower(costo) AND costo = upper(costo))) < count(costo) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT costo AS x, cargado_en, archivo, fila FROM consultas_raw WHERE costo LIKE ' %' OR costo LIKE '% ' OR (costo <> lower(costo) AND costo = upper(costo)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM consultas_raw WHERE costo IS NOT NULL HAVING count(costo) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'id_examen' AS columna, (count(*) FILTER (WHERE id_examen LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_examen LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_examen LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_examen <> lower(id_examen) AND id_examen = upper(id_examen))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_examen <> upper(id_examen) AND id_examen = lower(id_examen))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_examen, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_examen <> lower(id_examen) AND id_examen = upper(id_examen))) > 0 AND count(*) FILTER (WHERE (id_examen <> lower(id_examen) AND id_examen = upper(id_examen))) < count(id_examen) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_examen AS x, cargado_en, archivo, fila FROM examenes_raw WHERE id_examen LIKE ' %' OR id_examen LIKE '% ' OR (id_examen <> lower(id_examen) AND id_examen = upper(id_examen)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE id_examen IS NOT NULL HAVING count(id_examen) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'id_consulta' AS columna, (count(*) FILTER (WHERE id_consulta LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_consulta LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_consulta LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_consulta <> upper(id_consulta) AND id_consulta = lower(id_consulta))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_consulta, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))) > 0 AND count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))) < count(id_consulta) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_consulta AS x, cargado_en, archivo, fila FROM examenes_raw WHERE id_consulta LIKE ' %' OR id_consulta LIKE '% ' OR (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE id_consulta IS NOT NULL HAVING count(id_consulta) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'fecha_examen' AS columna, (count(*) FILTER (WHERE fecha_examen LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE fecha_examen LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE fecha_examen LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (fecha_examen <> lower(fecha_examen) AND fecha_examen = upper(fecha_examen))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (fecha_examen <> upper(fecha_examen) AND fecha_examen = lower(fecha_examen))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(fecha_examen, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (fecha_examen <> lower(fecha_examen) AND fecha_examen = upper(fecha_examen))) > 0 AND count(*) FILTER (WHERE (fecha_examen <> lower(fecha_examen) AND fecha_examen = upper(fecha_examen))) < count(fecha_examen) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT fecha_examen AS x, cargado_en, archivo, fila FROM examenes_raw WHERE fecha_examen LIKE ' %' OR fecha_examen LIKE '% ' OR (fecha_examen <> lower(fecha_examen) AND fecha_examen = upper(fecha_examen)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE fecha_examen IS NOT NULL HAVING count(fecha_examen) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'tipo_examen' AS columna, (count(*) FILTER (WHERE tipo_examen LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE tipo_examen LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE tipo_examen LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (tipo_examen <> lower(tipo_examen) AND tipo_examen = upper(tipo_examen))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (tipo_examen <> upper(tipo_examen) AND tipo_examen = lower(tipo_examen))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(tipo_examen, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (tipo_examen <> lower(tipo_examen) AND tipo_examen = upper(tipo_examen))) > 0 AND count(*) FILTER (WHERE (tipo_examen <> lower(tipo_examen) AND tipo_examen = upper(tipo_examen))) < count(tipo_examen) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT tipo_examen AS x, cargado_en, archivo, fila FROM examenes_raw WHERE tipo_examen LIKE ' %' OR tipo_examen LIKE '% ' OR (tipo_examen <> lower(tipo_examen) AND tipo_examen = upper(tipo_examen)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE tipo_examen IS NOT NULL HAVING count(tipo_examen) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'resultado' AS columna, (count(*) FILTER (WHERE resultado LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE resultado LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE resultado LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (resultado <> lower(resultado) AND resultado = upper(resultado))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (resultado <> upper(resultado) AND resultado = lower(resultado))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(resultado, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (resultado <> lower(resultado) AND resultado = upper(resultado))) > 0 AND count(*) FILTER (WHERE (resultado <> lower(resultado) AND resultado = upper(resultado))) < count(resultado) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT resultado AS x, cargado_en, archivo, fila FROM examenes_raw WHERE resultado LIKE ' %' OR resultado LIKE '% ' OR (resultado <> lower(resultado) AND resultado = upper(resultado)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE resultado IS NOT NULL HAVING count(resultado) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'unidad' AS columna, (count(*) FILTER (WHERE unidad LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE unidad LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE unidad LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (unidad <> lower(unidad) AND unidad = upper(unidad))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (unidad <> upper(unidad) AND unidad = lower(unidad))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(unidad, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (unidad <> lower(unidad) AND unidad = upper(unidad))) > 0 AND count(*) FILTER (WHERE (unidad <> lower(unidad) AND unidad = upper(unidad))) < count(unidad) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT unidad AS x, cargado_en, archivo, fila FROM examenes_raw WHERE unidad LIKE ' %' OR unidad LIKE '% ' OR (unidad <> lower(unidad) AND unidad = upper(unidad)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE unidad IS NOT NULL HAVING count(unidad) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'valor_referencia' AS columna, (count(*) FILTER (WHERE valor_referencia LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE valor_referencia LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE valor_referencia LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (valor_referencia <> lower(valor_referencia) AND valor_referencia = upper(valor_referencia))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (valor_referencia <> upper(valor_referencia) AND valor_referencia = lower(valor_referencia))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(valor_referencia, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (valor_referencia <> lower(valor_referencia) AND valor_referencia = upper(valor_referencia))) > 0 AND count(*) FILTER (WHERE (valor_referencia <> lower(valor_referencia) AND valor_referencia = upper(valor_referencia))) < count(valor_referencia) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT valor_referencia AS x, cargado_en, archivo, fila FROM examenes_raw WHERE valor_referencia LIKE ' %' OR valor_referencia LIKE '% ' OR (valor_referencia <> lower(valor_referencia) AND valor_referencia = upper(valor_referencia)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE valor_referencia IS NOT NULL HAVING count(valor_referencia) > 0
UNION ALL
SELECT 'examenes' AS tabla, 'laboratorio' AS columna, (count(*) FILTER (WHERE laboratorio LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE laboratorio LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE laboratorio LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (laboratorio <> lower(laboratorio) AND laboratorio = upper(laboratorio))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (laboratorio <> upper(laboratorio) AND laboratorio = lower(laboratorio))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(laboratorio, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (laboratorio <> lower(laboratorio) AND laboratorio = upper(laboratorio))) > 0 AND count(*) FILTER (WHERE (laboratorio <> lower(laboratorio) AND laboratorio = upper(laboratorio))) < count(laboratorio) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT laboratorio AS x, cargado_en, archivo, fila FROM examenes_raw WHERE laboratorio LIKE ' %' OR laboratorio LIKE '% ' OR (laboratorio <> lower(laboratorio) AND laboratorio = upper(laboratorio)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM examenes_raw WHERE laboratorio IS NOT NULL HAVING count(laboratorio) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_prescripcion' AS columna, (count(*) FILTER (WHERE id_prescripcion LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_prescripcion LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_prescripcion LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_prescripcion <> lower(id_prescripcion) AND id_prescripcion = upper(id_prescripcion))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_prescripcion <> upper(id_prescripcion) AND id_prescripcion = lower(id_prescripcion))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_prescripcion, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_prescripcion <> lower(id_prescripcion) AND id_prescripcion = upper(id_prescripcion))) > 0 AND count(*) FILTER (WHERE (id_prescripcion <> lower(id_prescripcion) AND id_prescripcion = upper(id_prescripcion))) < count(id_prescripcion) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_prescripcion AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE id_prescripcion LIKE ' %' OR id_prescripcion LIKE '% ' OR (id_prescripcion <> lower(id_prescripcion) AND id_prescripcion = upper(id_prescripcion)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE id_prescripcion IS NOT NULL HAVING count(id_prescripcion) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'id_consulta' AS columna, (count(*) FILTER (WHERE id_consulta LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE id_consulta LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE id_consulta LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (id_consulta <> upper(id_consulta) AND id_consulta = lower(id_consulta))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(id_consulta, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))) > 0 AND count(*) FILTER (WHERE (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta))) < count(id_consulta) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT id_consulta AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE id_consulta LIKE ' %' OR id_consulta LIKE '% ' OR (id_consulta <> lower(id_consulta) AND id_consulta = upper(id_consulta)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE id_consulta IS NOT NULL HAVING count(id_consulta) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'medicamento' AS columna, (count(*) FILTER (WHERE medicamento LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE medicamento LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE medicamento LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (medicamento <> lower(medicamento) AND medicamento = upper(medicamento))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (medicamento <> upper(medicamento) AND medicamento = lower(medicamento))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(medicamento, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (medicamento <> lower(medicamento) AND medicamento = upper(medicamento))) > 0 AND count(*) FILTER (WHERE (medicamento <> lower(medicamento) AND medicamento = upper(medicamento))) < count(medicamento) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT medicamento AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE medicamento LIKE ' %' OR medicamento LIKE '% ' OR (medicamento <> lower(medicamento) AND medicamento = upper(medicamento)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE medicamento IS NOT NULL HAVING count(medicamento) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'dosis' AS columna, (count(*) FILTER (WHERE dosis LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE dosis LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE dosis LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (dosis <> lower(dosis) AND dosis = upper(dosis))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (dosis <> upper(dosis) AND dosis = lower(dosis))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(dosis, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (dosis <> lower(dosis) AND dosis = upper(dosis))) > 0 AND count(*) FILTER (WHERE (dosis <> lower(dosis) AND dosis = upper(dosis))) < count(dosis) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT dosis AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE dosis LIKE ' %' OR dosis LIKE '% ' OR (dosis <> lower(dosis) AND dosis = upper(dosis)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE dosis IS NOT NULL HAVING count(dosis) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'frecuencia' AS columna, (count(*) FILTER (WHERE frecuencia LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE frecuencia LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE frecuencia LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (frecuencia <> lower(frecuencia) AND frecuencia = upper(frecuencia))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (frecuencia <> upper(frecuencia) AND frecuencia = lower(frecuencia))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(frecuencia, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (frecuencia <> lower(frecuencia) AND frecuencia = upper(frecuencia))) > 0 AND count(*) FILTER (WHERE (frecuencia <> lower(frecuencia) AND frecuencia = upper(frecuencia))) < count(frecuencia) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT frecuencia AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE frecuencia LIKE ' %' OR frecuencia LIKE '% ' OR (frecuencia <> lower(frecuencia) AND frecuencia = upper(frecuencia)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE frecuencia IS NOT NULL HAVING count(frecuencia) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'duracion_dias' AS columna, (count(*) FILTER (WHERE duracion_dias LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE duracion_dias LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE duracion_dias LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (duracion_dias <> lower(duracion_dias) AND duracion_dias = upper(duracion_dias))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (duracion_dias <> upper(duracion_dias) AND duracion_dias = lower(duracion_dias))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(duracion_dias, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (duracion_dias <> lower(duracion_dias) AND duracion_dias = upper(duracion_dias))) > 0 AND count(*) FILTER (WHERE (duracion_dias <> lower(duracion_dias) AND duracion_dias = upper(duracion_dias))) < count(duracion_dias) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT duracion_dias AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE duracion_dias LIKE ' %' OR duracion_dias LIKE '% ' OR (duracion_dias <> lower(duracion_dias) AND duracion_dias = upper(duracion_dias)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE duracion_dias IS NOT NULL HAVING count(duracion_dias) > 0
UNION ALL
SELECT 'medicamentos' AS tabla, 'costo_unitario' AS columna, (count(*) FILTER (WHERE costo_unitario LIKE ' %'))::BIGINT AS inicio_espacio, (count(*) FILTER (WHERE costo_unitario LIKE '% '))::BIGINT AS fin_espacio,
  (count(*) FILTER (WHERE costo_unitario LIKE '%  %'))::BIGINT AS doble_espacio, (count(*) FILTER (WHERE (costo_unitario <> lower(costo_unitario) AND costo_unitario = upper(costo_unitario))))::BIGINT AS mayusculas, (count(*) FILTER (WHERE (costo_unitario <> upper(costo_unitario) AND costo_unitario = lower(costo_unitario))))::BIGINT AS minusculas,
  (count(*) FILTER (WHERE regexp_matches(costo_unitario, '[^\p{L}\p{N}_\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}./,+()\-]')))::BIGINT AS raros, count(*) FILTER (WHERE (costo_unitario <> lower(costo_unitario) AND costo_unitario = upper(costo_unitario))) > 0 AND count(*) FILTER (WHERE (costo_unitario <> lower(costo_unitario) AND costo_unitario = upper(costo_unitario))) < count(costo_unitario) AS case_mixto,
  coalesce((SELECT list(x ORDER BY cargado_en, archivo, fila) FROM (SELECT costo_unitario AS x, cargado_en, archivo, fila FROM medicamentos_raw WHERE costo_unitario LIKE ' %' OR costo_unitario LIKE '% ' OR (costo_unitario <> lower(costo_unitario) AND costo_unitario = upper(costo_unitario)) ORDER BY cargado_en, archivo, fila LIMIT 5)), []::VARCHAR[]) AS ejemplos
FROM medicamentos_raw WHERE costo_unitario IS NOT NULL HAVING count(costo_unitario) > 0
