WITH rates AS (
  SELECT 'old' AS version, ano, id_municipio, avg(taxa_alfabetizacao) AS rate
  FROM silver_municipal_results WHERE rede = 'Municipal' GROUP BY ALL
  UNION ALL
  SELECT 'new', ano, id_municipio, avg(taxa_alfabetizacao)
  FROM silver_stream_upsert WHERE rede = 'Municipal' GROUP BY ALL
), pairs AS (
  SELECT n.version, n.ano, o.rate AS x, n.rate AS y
  FROM rates n JOIN rates o ON o.version = n.version AND o.id_municipio = n.id_municipio AND o.ano = n.ano - 1
  WHERE x IS NOT NULL AND y IS NOT NULL
), fits AS (
  SELECT version, ano, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
  FROM pairs GROUP BY ALL HAVING count(DISTINCT x) > 1
)
SELECT p.ano, count(*) AS pares, sqrt(avg((y - o.a - o.b * x) ** 2)) AS rmse_modelo_antigo,
  n.a AS intercepto, n.b AS inclinacao, sqrt(avg((y - n.a - n.b * x) ** 2)) AS rmse_modelo_novo
FROM pairs p
LEFT JOIN fits o ON o.ano = p.ano AND o.version = 'old'
LEFT JOIN fits n ON n.ano = p.ano AND n.version = 'new'
WHERE p.version = 'new'
GROUP BY ALL
