WITH described AS (
  SELECT ['taxa_alfabetizacao', 'media_portugues', 'meta_alfabetizacao_2024', 'meta_alfabetizacao_2030',
    'percentual_participacao'] AS names
), cells AS (
  SELECT tabela, unnest(names) AS coluna, unnest([taxa_alfabetizacao, media_portugues, meta_alfabetizacao_2024,
    meta_alfabetizacao_2030, percentual_participacao]) AS v
  FROM newest_sources, described
), exact AS (
  SELECT tabela, coluna, count(v) AS contagem, avg(v) AS media, stddev_samp(v) AS desvio, min(v) AS minimo,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS maximo
  FROM (SELECT tabela, unnest(list_intersect(colunas, names)) AS coluna FROM source_columns, described)
  LEFT JOIN cells USING (tabela, coluna)
  GROUP BY ALL
)
SELECT tabela, coluna, contagem, round(COLUMNS(* EXCLUDE (tabela, coluna, contagem))::DECIMAL(28, 9), 2)::DOUBLE
FROM exact
