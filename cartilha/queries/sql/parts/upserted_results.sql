-- The municipal results with the winning events applied, under each rule.
SELECT rule, ano, coalesce(r.uf, e.uf) AS uf, id_municipio,
  coalesce(r.nome_municipio, e.nome_municipio) AS nome_municipio, serie, rede,
  CASE WHEN evento_id IS NULL THEN taxa_alfabetizacao ELSE taxa_alfabetizacao_atualizada END AS taxa_alfabetizacao,
  media_portugues,
  CASE WHEN evento_id IS NULL THEN 'batch' ELSE 'streaming' END AS origem_ultimo_valor,
  timestamp_evento AS data_ultima_atualizacao
FROM (SELECT *, unnest(['arrival', 'event_time', 'since_reload']) AS rule FROM silver_municipal_results) r
FULL JOIN winning_events e USING (rule, ano, id_municipio, rede)
