WITH results AS (
  SELECT 'municipio' AS comparacao, id_municipio AS entity FROM newest_municipio
  UNION SELECT 'municipio_rede_3', id_municipio FROM newest_municipio WHERE rede = 3
  UNION SELECT 'uf_rede_5', sigla_uf FROM newest_uf WHERE rede = 5
), targets AS (
  SELECT unnest(['municipio', 'municipio_rede_3']) AS comparacao, id_municipio AS entity
  FROM newest_meta_alfabetizacao_municipio
  UNION SELECT 'uf_rede_5', sigla_uf FROM newest_meta_alfabetizacao_uf
), paired AS (
  SELECT comparacao, r.entity AS result, t.entity AS target
  FROM results r FULL JOIN targets t USING (comparacao, entity)
)
SELECT comparacao, count(*) FILTER (result = target) AS em_ambas,
  count(result) FILTER (target IS NULL) AS so_resultado, count(target) FILTER (result IS NULL) AS so_meta
FROM (VALUES ('municipio'), ('municipio_rede_3'), ('uf_rede_5')) AS c(comparacao) LEFT JOIN paired USING (comparacao)
GROUP BY comparacao
