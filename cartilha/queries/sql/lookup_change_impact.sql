WITH entries AS (
  SELECT CASE WHEN id_tabela = 'municipio' AND nome_coluna IN ('rede', 'serie') THEN nome_coluna END AS coluna,
    chave AS code, valor AS label, dense_rank() OVER (ORDER BY data_ingestao_datalake DESC) AS age, 1 AS source
  FROM dicionario
  UNION ALL
  SELECT 'uf', CAST(ibge_code AS VARCHAR), m.uf, dense_rank() OVER (ORDER BY data_ingestao_datalake DESC), 2
  FROM ibge_uf_map m
  UNION ALL
  SELECT 'nome_municipio', codigo_municipio, nome_municipio, dense_rank() OVER (ORDER BY data_ingestao_datalake DESC), 3
  FROM ibge_municipios
), versions AS (
  SELECT coluna, code, max(label) FILTER (age = 1) AS newer, max(label) FILTER (age = least(loads, 2)) AS older
  FROM (SELECT *, max(age) OVER (PARTITION BY source) AS loads FROM entries)
  GROUP BY ALL
), uses AS (
  SELECT ano, unnest(['rede', 'serie', 'uf', 'nome_municipio']) AS coluna,
    unnest([CAST(rede AS VARCHAR), CAST(serie AS VARCHAR), left(id_municipio, 2), id_municipio]) AS code
  FROM newest_municipio
)
SELECT ano, coluna,
  count(*) FILTER (older IS NULL AND newer IS NOT NULL) AS ganhos,
  count(*) FILTER (older IS NOT NULL AND newer IS NULL) AS perdidos,
  count(*) FILTER (older <> newer) AS alterados
FROM uses LEFT JOIN versions USING (coluna, code)
GROUP BY ALL
