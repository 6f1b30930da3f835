SELECT tabela, ano, data_ingestao_datalake, count(*) AS linhas,
  rank() OVER (PARTITION BY tabela, ano ORDER BY data_ingestao_datalake DESC) = 1 AS mais_recente
FROM (
  SELECT 'municipio' AS tabela, ano, data_ingestao_datalake FROM municipio
  UNION ALL SELECT 'uf', ano, data_ingestao_datalake FROM uf
  UNION ALL SELECT 'meta_alfabetizacao_municipio', ano, data_ingestao_datalake FROM meta_alfabetizacao_municipio
  UNION ALL SELECT 'meta_alfabetizacao_uf', ano, data_ingestao_datalake FROM meta_alfabetizacao_uf
  UNION ALL SELECT 'meta_alfabetizacao_brasil', ano, data_ingestao_datalake FROM meta_alfabetizacao_brasil
  UNION ALL SELECT 'alunos', ano, data_ingestao_datalake FROM alunos
  UNION ALL SELECT 'dicionario', NULL, data_ingestao_datalake FROM dicionario
  UNION ALL SELECT 'ibge_uf_map', NULL, data_ingestao_datalake FROM ibge_uf_map
  UNION ALL SELECT 'ibge_municipios', NULL, data_ingestao_datalake FROM ibge_municipios
)
GROUP BY tabela, ano, data_ingestao_datalake
