SELECT ano, id_municipio, r.uf, nome_municipio,
  avg(taxa_alfabetizacao) FILTER (rede = 'Municipal') AS taxa_alfabetizacao_municipal,
  avg(taxa_alfabetizacao) FILTER (rede = 'Estadual') AS taxa_alfabetizacao_estadual,
  avg(taxa_alfabetizacao) FILTER (rede = 'Pública (Estadual e Municipal)') AS taxa_alfabetizacao_publica,
  taxa_alfabetizacao_municipal - taxa_alfabetizacao_estadual AS gap_taxa_alfabetizacao_municipal_estadual,
  avg(media_portugues) FILTER (rede = 'Municipal') AS media_portugues_municipal,
  avg(media_portugues) FILTER (rede = 'Estadual') AS media_portugues_estadual,
  avg(media_portugues) FILTER (rede = 'Pública (Estadual e Municipal)') AS media_portugues_publica,
  media_portugues_municipal - media_portugues_estadual AS gap_media_portugues_municipal_estadual
FROM silver_municipal_results r
GROUP BY ano, id_municipio, r.uf, nome_municipio
HAVING count(coalesce(taxa_alfabetizacao, media_portugues))
  FILTER (rede IN ('Municipal', 'Estadual', 'Pública (Estadual e Municipal)')) > 0
