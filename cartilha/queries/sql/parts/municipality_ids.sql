-- The non-null ids in municipal results and targets, one row per source row, with their state.
SELECT tabela, id_municipio, s.uf
FROM newest_sources LEFT JOIN state_of_prefix s ON s.prefix = left(id_municipio, 2)
WHERE tabela IN ('municipio', 'meta_alfabetizacao_municipio') AND id_municipio IS NOT NULL
