SELECT r.ano, r.rede,
  (SELECT count(DISTINCT id_municipio) FROM newest_meta_alfabetizacao_municipio y WHERE y.ano = r.ano) AS metas,
  count(DISTINCT t.id_municipio) AS com_resultado,
  count(DISTINCT t.id_municipio) FILTER (t.taxa_alfabetizacao = r.taxa_alfabetizacao) AS mesma_taxa
FROM newest_municipio r
LEFT JOIN newest_meta_alfabetizacao_municipio t ON t.ano = r.ano AND t.id_municipio = r.id_municipio
WHERE r.rede IS NOT NULL
GROUP BY r.ano, r.rede
