-- The newest loads of all nine source tables, stacked.
SELECT 'municipio' AS tabela, * REPLACE (CAST(rede AS VARCHAR) AS rede) FROM newest_municipio
UNION ALL BY NAME SELECT 'uf' AS tabela, * REPLACE (CAST(rede AS VARCHAR) AS rede) FROM newest_uf
UNION ALL BY NAME SELECT 'alunos' AS tabela, * REPLACE (CAST(rede AS VARCHAR) AS rede) FROM newest_alunos
UNION ALL BY NAME SELECT 'meta_alfabetizacao_municipio' AS tabela, * FROM newest_meta_alfabetizacao_municipio
UNION ALL BY NAME SELECT 'meta_alfabetizacao_uf' AS tabela, * FROM newest_meta_alfabetizacao_uf
UNION ALL BY NAME SELECT 'meta_alfabetizacao_brasil' AS tabela, * FROM newest_meta_alfabetizacao_brasil
UNION ALL BY NAME SELECT 'dicionario' AS tabela, * FROM newest_dicionario
UNION ALL BY NAME SELECT 'ibge_uf_map' AS tabela, * FROM newest_ibge_uf_map
UNION ALL BY NAME SELECT 'ibge_municipios' AS tabela, * FROM newest_ibge_municipios
