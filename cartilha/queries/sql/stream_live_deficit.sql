WITH latest AS (
  SELECT ano, id_municipio, e.uf, taxa_alfabetizacao_atualizada AS taxa_atual
  FROM winning_events e
  WHERE rule = 'arrival' AND rede = 'Municipal'
)
SELECT ano, id_municipio, l.uf, taxa_atual, avg(taxa_alfabetizacao) AS taxa_publicada,
  avg(t.meta_alfabetizacao) AS meta_alfabetizacao, taxa_atual - avg(t.meta_alfabetizacao) AS deficit_atual
FROM latest l LEFT JOIN rated_targets t USING (ano, id_municipio)
GROUP BY ano, id_municipio, l.uf, taxa_atual
