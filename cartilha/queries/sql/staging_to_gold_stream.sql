WITH winners AS (
  SELECT ano, id_municipio, label AS rede, e.uf, rate, id_objeto
  FROM checked_files e
  WHERE motivo IS NULL
  QUALIFY row_number() OVER (PARTITION BY ano, id_municipio, label ORDER BY recebido_em DESC, id_objeto DESC) = 1
), updated AS (
  SELECT ano, id_municipio, rede, coalesce(r.uf, w.uf) AS uf, media_portugues,
    CASE WHEN id_objeto IS NULL THEN taxa_alfabetizacao ELSE rate END AS taxa_alfabetizacao
  FROM silver_municipal_results r FULL JOIN winners w USING (ano, id_municipio, rede)
)
SELECT ano, id_municipio, u.uf, nome_municipio,
  avg(taxa_alfabetizacao) FILTER (rede = 'Municipal') AS taxa_alfabetizacao_municipal,
  avg(taxa_alfabetizacao) FILTER (rede = 'Estadual') AS taxa_alfabetizacao_estadual,
  avg(taxa_alfabetizacao) FILTER (rede = 'Pública (Estadual e Municipal)') AS taxa_alfabetizacao_publica,
  taxa_alfabetizacao_municipal - taxa_alfabetizacao_estadual AS gap_taxa_alfabetizacao_municipal_estadual,
  avg(media_portugues) FILTER (rede = 'Municipal') AS media_portugues_municipal,
  avg(media_portugues) FILTER (rede = 'Estadual') AS media_portugues_estadual,
  avg(media_portugues) FILTER (rede = 'Pública (Estadual e Municipal)') AS media_portugues_publica,
  media_portugues_municipal - media_portugues_estadual AS gap_media_portugues_municipal_estadual
FROM updated u LEFT JOIN name_of_id ON codigo_municipio = id_municipio
GROUP BY ano, id_municipio, u.uf, nome_municipio
HAVING count(coalesce(taxa_alfabetizacao, media_portugues))
  FILTER (rede IN ('Municipal', 'Estadual', 'Pública (Estadual e Municipal)')) > 0
