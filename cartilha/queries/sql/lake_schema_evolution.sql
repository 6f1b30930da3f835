WITH delivered AS (
  SELECT tabela, whole['ano'] AS ano,
    CASE WHEN 'id_municipio' IN colunas THEN txt['id_municipio'] WHEN 'sigla_uf' IN colunas THEN txt['sigla_uf'] END
      AS entidade,
    num['taxa_alfabetizacao'] AS taxa_alfabetizacao,
    CASE WHEN ano // 100 = 20 THEN num['meta_alfabetizacao_' || ano] END AS target,
    [cell FOR cell IN map_entries(txt)
     IF cell.value IS NOT NULL AND cell.key NOT IN colunas AND cell.key <> 'data_ingestao_datalake'] AS added
  FROM csv_records JOIN source_columns USING (tabela)
  WHERE ano IS NOT NULL AND (tabela IN ('municipio', 'uf') OR tabela LIKE 'meta%')
),
archived AS (
  SELECT tabela, ano, coalesce(id_municipio, sigla_uf), taxa_alfabetizacao,
    CASE WHEN ano >= 2024 THEN list_extract([*COLUMNS('^meta_alfabetizacao_20')], ano - 2023) END, []
  FROM newest_sources ANTI JOIN delivered USING (tabela, ano)
  WHERE tabela IN ('municipio', 'uf') OR tabela LIKE 'meta%'
),
prefixes AS (
  SELECT whole['ibge_code']::VARCHAR FROM csv_records WHERE tabela = 'ibge_uf_map' AND txt['uf'] IS NOT NULL
  UNION
  SELECT prefix FROM state_of_prefix WHERE NOT EXISTS (FROM csv_records WHERE tabela = 'ibge_uf_map')
),
sources AS (SELECT *, left(entidade, 2) IN (FROM prefixes) AS has_state FROM (FROM delivered UNION ALL FROM archived)),
indicators(tabela, indicator) AS (
  VALUES ('meta_alfabetizacao_municipio', 'indicador_vs_meta_municipal'),
    ('meta_alfabetizacao_uf', 'indicador_vs_meta_uf'), ('meta_alfabetizacao_brasil', 'indicador_vs_meta_brasil')
),
stored AS (
  SELECT tabela, ano, entidade, taxa_alfabetizacao, NULL::DOUBLE AS meta_alfabetizacao, added
  FROM sources WHERE has_state OR tabela <> 'municipio'
  UNION ALL
  SELECT indicator, ano, entidade, taxa_alfabetizacao, target,
    [cell FOR cell IN added IF NOT regexp_full_match(cell.key, 'meta_alfabetizacao_20[0-9][0-9]')]
  FROM sources JOIN indicators USING (tabela) WHERE has_state OR tabela <> 'meta_alfabetizacao_municipio'
)
SELECT tabela, ano, entidade, taxa_alfabetizacao, meta_alfabetizacao, cell.key AS coluna, cell.value AS valor
FROM (SELECT *, unnest(if(added = [], [NULL], added)) AS cell FROM stored)
