-- The clean patient table.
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
)
SELECT * FROM pacientes_clean
