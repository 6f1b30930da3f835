-- Each source table's columns in stored order, without the load stamp.
SELECT table_name AS tabela, list(column_name ORDER BY ordinal_position) AS colunas
FROM information_schema.columns
WHERE column_name <> 'data_ingestao_datalake'
  AND table_name IN (
    'municipio', 'uf', 'meta_alfabetizacao_municipio', 'meta_alfabetizacao_uf', 'meta_alfabetizacao_brasil',
    'alunos', 'dicionario', 'ibge_uf_map', 'ibge_municipios')
GROUP BY ALL
