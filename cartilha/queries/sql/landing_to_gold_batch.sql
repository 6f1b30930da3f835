-- The delivery is one more load of each table, with the columns that the indicator reads.
WITH delivered AS (
  SELECT tabela, txt, whole, num, whole['ano'] AS ano, TIMESTAMPTZ 'infinity' AS data_ingestao_datalake
  FROM csv_records
),
municipio AS (
  FROM municipio
  UNION ALL BY NAME
  SELECT ano, txt['id_municipio'] AS id_municipio, whole['serie'] AS serie, whole['rede'] AS rede,
    num['media_portugues'] AS media_portugues, data_ingestao_datalake
  FROM delivered WHERE tabela = 'municipio' AND ano IS NOT NULL
),
meta_alfabetizacao_municipio AS (
  FROM meta_alfabetizacao_municipio
  UNION ALL BY NAME
  SELECT ano, txt['id_municipio'] AS id_municipio, txt['rede'] AS rede, num['taxa_alfabetizacao'] AS taxa_alfabetizacao,
    num['meta_alfabetizacao_2024'] AS meta_alfabetizacao_2024,
    num['meta_alfabetizacao_2025'] AS meta_alfabetizacao_2025,
    num['meta_alfabetizacao_2026'] AS meta_alfabetizacao_2026,
    num['meta_alfabetizacao_2027'] AS meta_alfabetizacao_2027,
    num['meta_alfabetizacao_2028'] AS meta_alfabetizacao_2028,
    num['meta_alfabetizacao_2029'] AS meta_alfabetizacao_2029,
    num['meta_alfabetizacao_2030'] AS meta_alfabetizacao_2030,
    num['percentual_participacao'] AS percentual_participacao, num['nivel_alfabetizacao'] AS nivel_alfabetizacao,
    data_ingestao_datalake
  FROM delivered WHERE tabela = 'meta_alfabetizacao_municipio' AND ano IS NOT NULL
),
dicionario AS (
  FROM dicionario
  UNION ALL
  SELECT txt['id_tabela'], txt['nome_coluna'], txt['chave'], txt['valor'], NULL, data_ingestao_datalake
  FROM delivered WHERE tabela = 'dicionario'
),
ibge_uf_map AS (
  FROM ibge_uf_map
  UNION ALL
  SELECT whole['ibge_code'], txt['uf'], data_ingestao_datalake FROM delivered WHERE tabela = 'ibge_uf_map'
),
ibge_municipios AS (
  FROM ibge_municipios
  UNION ALL
  SELECT txt['codigo_municipio'], txt['nome_municipio'], data_ingestao_datalake
  FROM delivered WHERE tabela = 'ibge_municipios'
)
SELECT * FROM ({{gold_target_municipal}})
