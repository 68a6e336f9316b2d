-- Row count and each column's position and type, per raw table.
SELECT 'pacientes' AS tabla, c.columna, c.posicion::INTEGER AS posicion, c.tipo, (SELECT count(*) FROM pacientes)::BIGINT AS filas, 9::INTEGER AS columnas FROM (VALUES ('id_paciente', 1, 'string'), ('fecha_nacimiento', 2, 'string'), ('genero', 3, 'string'), ('prevision', 4, 'string'), ('comuna', 5, 'string'), ('telefono', 6, 'string'), ('archivo', 7, 'string'), ('fila', 8, 'bigint'), ('cargado_en', 9, 'timestamp')) c(columna, posicion, tipo)
UNION ALL
SELECT 'consultas' AS tabla, c.columna, c.posicion::INTEGER AS posicion, c.tipo, (SELECT count(*) FROM consultas)::BIGINT AS filas, 11::INTEGER AS columnas FROM (VALUES ('id_consulta', 1, 'string'), ('id_paciente', 2, 'string'), ('id_medico', 3, 'string'), ('fecha', 4, 'string'), ('especialidad', 5, 'string'), ('diagnostico_principal', 6, 'string'), ('diagnostico_secundario', 7, 'string'), ('costo', 8, 'string'), ('archivo', 9, 'string'), ('fila', 10, 'bigint'), ('cargado_en', 11, 'timestamp')) c(columna, posicion, tipo)
UNION ALL
SELECT 'examenes' AS tabla, c.columna, c.posicion::INTEGER AS posicion, c.tipo, (SELECT count(*) FROM examenes)::BIGINT AS filas, 11::INTEGER AS columnas FROM (VALUES ('id_examen', 1, 'string'), ('id_consulta', 2, 'string'), ('fecha_examen', 3, 'string'), ('tipo_examen', 4, 'string'), ('resultado', 5, 'string'), ('unidad', 6, 'string'), ('valor_referencia', 7, 'string'), ('laboratorio', 8, 'string'), ('archivo', 9, 'string'), ('fila', 10, 'bigint'), ('cargado_en', 11, 'timestamp')) c(columna, posicion, tipo)
UNION ALL
SELECT 'medicamentos' AS tabla, c.columna, c.posicion::INTEGER AS posicion, c.tipo, (SELECT count(*) FROM medicamentos)::BIGINT AS filas, 10::INTEGER AS columnas FROM (VALUES ('id_prescripcion', 1, 'string'), ('id_consulta', 2, 'string'), ('medicamento', 3, 'string'), ('dosis', 4, 'string'), ('frecuencia', 5, 'string'), ('duracion_dias', 6, 'string'), ('costo_unitario', 7, 'string'), ('archivo', 8, 'string'), ('fila', 9, 'bigint'), ('cargado_en', 10, 'timestamp')) c(columna, posicion, tipo)
