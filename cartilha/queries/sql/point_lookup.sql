SELECT id_municipio, serie, rede, taxa_alfabetizacao, origem_ultimo_valor, data_ultima_atualizacao
FROM silver_stream_upsert
WHERE ano = 2024 AND id_municipio = (
  SELECT id_municipio FROM eventos WHERE ano = 2024 AND id_municipio IS NOT NULL
  GROUP BY id_municipio ORDER BY count(*) DESC, id_municipio LIMIT 1)
