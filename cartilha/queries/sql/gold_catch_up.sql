WITH last_build AS (SELECT TIMESTAMPTZ '2026-05-01 00:00:00+00'),
before AS (
  WITH municipio AS (FROM municipio WHERE data_ingestao_datalake < (FROM last_build)),
  uf AS (FROM uf WHERE data_ingestao_datalake < (FROM last_build)),
  meta_alfabetizacao_municipio AS (FROM meta_alfabetizacao_municipio WHERE data_ingestao_datalake < (FROM last_build)),
  meta_alfabetizacao_uf AS (FROM meta_alfabetizacao_uf WHERE data_ingestao_datalake < (FROM last_build)),
  meta_alfabetizacao_brasil AS (FROM meta_alfabetizacao_brasil WHERE data_ingestao_datalake < (FROM last_build))
  SELECT tabela, ano, linhas AS rows_before, valor_medio AS valor_medio_antes FROM ({{gold_full_rebuild}})
),
-- Of the five tables, events change the values of the municipal gaps alone.
streamed_gaps AS (
  SELECT ano,
    avg(taxa_alfabetizacao) FILTER (rede = 'Municipal') - avg(taxa_alfabetizacao) FILTER (rede = 'Estadual') AS gap
  FROM silver_stream_upsert
  WHERE rede IN ('Municipal', 'Estadual', 'Pública (Estadual e Municipal)')
  GROUP BY ano, id_municipio
  HAVING count(coalesce(taxa_alfabetizacao, media_portugues)) > 0
),
after AS (
  SELECT tabela, ano, reconstruido, linhas, valor_medio
  FROM gold_incremental_refresh WHERE tabela <> 'desigualdade_por_rede_municipio'
  UNION ALL
  SELECT 'desigualdade_por_rede_municipio', ano,
    ano IN (SELECT ano FROM municipio WHERE data_ingestao_datalake >= (FROM last_build)), count(*), avg(gap)
  FROM streamed_gaps
  GROUP BY ano
)
SELECT tabela, ano,
  reconstruido OR tabela IN ('indicador_vs_meta_municipal', 'desigualdade_por_rede_municipio')
    AND ano IN (SELECT ano FROM winning_events) AS desatualizado,
  coalesce(rows_before, 0) AS linhas_antes, linhas, valor_medio_antes, valor_medio
FROM after LEFT JOIN before USING (tabela, ano)
