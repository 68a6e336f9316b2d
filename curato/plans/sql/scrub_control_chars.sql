-- Raw cells whose text changes when control characters are removed.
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
SELECT 'pacientes' AS tabla, archivo, fila, 'id_paciente' AS columna, id_paciente AS antes, regexp_replace(id_paciente, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM pacientes_raw WHERE id_paciente <> regexp_replace(id_paciente, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'pacientes' AS tabla, archivo, fila, 'fecha_nacimiento' AS columna, fecha_nacimiento AS antes, regexp_replace(fecha_nacimiento, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM pacientes_raw WHERE fecha_nacimiento <> regexp_replace(fecha_nacimiento, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'pacientes' AS tabla, archivo, fila, 'genero' AS columna, genero AS antes, regexp_replace(genero, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM pacientes_raw WHERE genero <> regexp_replace(genero, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'pacientes' AS tabla, archivo, fila, 'prevision' AS columna, prevision AS antes, regexp_replace(prevision, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM pacientes_raw WHERE prevision <> regexp_replace(prevision, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'pacientes' AS tabla, archivo, fila, 'comuna' AS columna, comuna AS antes, regexp_replace(comuna, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM pacientes_raw WHERE comuna <> regexp_replace(comuna, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'pacientes' AS tabla, archivo, fila, 'telefono' AS columna, telefono AS antes, regexp_replace(telefono, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM pacientes_raw WHERE telefono <> regexp_replace(telefono, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'id_consulta' AS columna, id_consulta AS antes, regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE id_consulta <> regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'id_paciente' AS columna, id_paciente AS antes, regexp_replace(id_paciente, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE id_paciente <> regexp_replace(id_paciente, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'id_medico' AS columna, id_medico AS antes, regexp_replace(id_medico, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE id_medico <> regexp_replace(id_medico, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'fecha' AS columna, fecha AS antes, regexp_replace(fecha, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE fecha <> regexp_replace(fecha, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'especialidad' AS columna, especialidad AS antes, regexp_replace(especialidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE especialidad <> regexp_replace(especialidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'diagnostico_principal' AS columna, diagnostico_principal AS antes, regexp_replace(diagnostico_principal, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE diagnostico_principal <> regexp_replace(diagnostico_principal, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'diagnostico_secundario' AS columna, diagnostico_secundario AS antes, regexp_replace(diagnostico_secundario, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE diagnostico_secundario <> regexp_replace(diagnostico_secundario, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'consultas' AS tabla, archivo, fila, 'costo' AS columna, costo AS antes, regexp_replace(costo, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM consultas_raw WHERE costo <> regexp_replace(costo, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'id_examen' AS columna, id_examen AS antes, regexp_replace(id_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE id_examen <> regexp_replace(id_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'id_consulta' AS columna, id_consulta AS antes, regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE id_consulta <> regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'fecha_examen' AS columna, fecha_examen AS antes, regexp_replace(fecha_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE fecha_examen <> regexp_replace(fecha_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'tipo_examen' AS columna, tipo_examen AS antes, regexp_replace(tipo_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE tipo_examen <> regexp_replace(tipo_examen, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'resultado' AS columna, resultado AS antes, regexp_replace(resultado, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE resultado <> regexp_replace(resultado, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'unidad' AS columna, unidad AS antes, regexp_replace(unidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE unidad <> regexp_replace(unidad, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'valor_referencia' AS columna, valor_referencia AS antes, regexp_replace(valor_referencia, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE valor_referencia <> regexp_replace(valor_referencia, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'examenes' AS tabla, archivo, fila, 'laboratorio' AS columna, laboratorio AS antes, regexp_replace(laboratorio, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM examenes_raw WHERE laboratorio <> regexp_replace(laboratorio, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'id_prescripcion' AS columna, id_prescripcion AS antes, regexp_replace(id_prescripcion, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE id_prescripcion <> regexp_replace(id_prescripcion, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'id_consulta' AS columna, id_consulta AS antes, regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE id_consulta <> regexp_replace(id_consulta, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'medicamento' AS columna, medicamento AS antes, regexp_replace(medicamento, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE medicamento <> regexp_replace(medicamento, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'dosis' AS columna, dosis AS antes, regexp_replace(dosis, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE dosis <> regexp_replace(dosis, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'frecuencia' AS columna, frecuencia AS antes, regexp_replace(frecuencia, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE frecuencia <> regexp_replace(frecuencia, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'duracion_dias' AS columna, duracion_dias AS antes, regexp_replace(duracion_dias, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE duracion_dias <> regexp_replace(duracion_dias, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
UNION
SELECT 'medicamentos' AS tabla, archivo, fila, 'costo_unitario' AS columna, costo_unitario AS antes, regexp_replace(costo_unitario, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g') AS despues FROM medicamentos_raw WHERE costo_unitario <> regexp_replace(costo_unitario, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')
