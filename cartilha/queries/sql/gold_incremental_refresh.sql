WITH last_build AS (SELECT TIMESTAMPTZ '2026-05-01 00:00:00+00'),
earlier_gold AS (
  WITH municipio AS (FROM municipio WHERE data_ingestao_datalake < (FROM last_build)),
  uf AS (FROM uf WHERE data_ingestao_datalake < (FROM last_build)),
  meta_alfabetizacao_municipio AS (FROM meta_alfabetizacao_municipio WHERE data_ingestao_datalake < (FROM last_build)),
  meta_alfabetizacao_uf AS (FROM meta_alfabetizacao_uf WHERE data_ingestao_datalake < (FROM last_build)),
  meta_alfabetizacao_brasil AS (FROM meta_alfabetizacao_brasil WHERE data_ingestao_datalake < (FROM last_build))
  SELECT tabela, ano, linhas AS earlier_rows FROM ({{gold_full_rebuild}})
),
feeds(source, dependant) AS (
  VALUES ('municipio', 'indicador_vs_meta_municipal'), ('municipio', 'desigualdade_por_rede_municipio'),
    ('uf', 'indicador_vs_meta_uf'), ('uf', 'desigualdade_por_rede_uf'),
    ('meta_alfabetizacao_municipio', 'indicador_vs_meta_municipal'),
    ('meta_alfabetizacao_uf', 'indicador_vs_meta_uf'),
    ('meta_alfabetizacao_brasil', 'indicador_vs_meta_brasil')
),
refreshed AS (
  SELECT dependant, ano AS changed_year
  FROM snapshot_catalog JOIN feeds ON source = tabela
  WHERE data_ingestao_datalake >= (FROM last_build)
)
SELECT tabela, ano,
  EXISTS (FROM refreshed WHERE dependant = tabela AND (changed_year = ano OR tabela = 'indicador_vs_meta_brasil'))
    AS reconstruido,
  coalesce(earlier_rows, 0) AS linhas_antes, linhas, valor_medio
FROM gold_full_rebuild LEFT JOIN earlier_gold USING (tabela, ano)
