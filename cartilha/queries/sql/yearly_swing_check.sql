WITH states AS (
  SELECT ano, sigla_uf, avg(taxa_alfabetizacao) AS rate FROM newest_meta_alfabetizacao_uf GROUP BY ALL
)
SELECT n.ano, n.id_municipio, n.uf, n.avaliados, n.taxa_alfabetizacao - o.taxa_alfabetizacao AS variacao,
  sn.rate - so.rate AS variacao_uf, variacao - variacao_uf AS excesso
FROM municipal_scorecard n
JOIN municipal_scorecard o ON o.id_municipio = n.id_municipio AND o.ano = n.ano - 1
LEFT JOIN states sn ON sn.sigla_uf = n.uf AND sn.ano = n.ano
LEFT JOIN states so ON so.sigla_uf = n.uf AND so.ano = o.ano
WHERE variacao IS NOT NULL
