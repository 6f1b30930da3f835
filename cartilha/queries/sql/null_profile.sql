WITH filled AS (
  SELECT tabela, count(*) AS total, count(COLUMNS(* EXCLUDE (tabela))) FROM newest_sources GROUP BY tabela
)
SELECT tabela, coluna, total - present AS nulos, 100 * nulos / total AS percentual
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (tabela, total)) INTO NAME coluna VALUE present)
JOIN source_columns USING (tabela)
WHERE list_contains(colunas, coluna) AND present < total
