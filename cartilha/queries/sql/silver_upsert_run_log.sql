WITH deliveries AS (
  SELECT DISTINCT *, timezone('UTC', data_ingestao_datalake) AS landed,
    year(landed) || '-Q' || quarter(landed) AS trimestre
  FROM stream_enrich JOIN upsert_actions USING (evento_id, data_ingestao_datalake)
),
runs AS (
  SELECT trimestre, ano, d.uf, count(*) FILTER (acao = 'atualizado') AS atualizados,
    count(*) FILTER (acao = 'criado') AS criados, count(*) FILTER (acao = 'rejeitado') AS rejeitados
  FROM deliveries d
  GROUP BY ALL
),
quarters AS (SELECT DISTINCT trimestre FROM runs),
winners AS (
  SELECT q.trimestre, ano, d.uf, id_municipio, rede, true AS streamed,
    last(taxa_alfabetizacao_atualizada ORDER BY data_ingestao_datalake, evento_id) AS new_rate
  FROM quarters q JOIN deliveries d ON acao <> 'rejeitado' AND d.trimestre <= q.trimestre
  GROUP BY ALL
),
stored AS (
  SELECT trimestre, ano, uf, count(*) AS all_rows, count(streamed) AS streamed_rows,
    avg(if(streamed, new_rate, taxa_alfabetizacao)) AS taxa_media
  FROM (FROM silver_municipal_results, quarters) FULL JOIN winners USING (trimestre, ano, uf, id_municipio, rede)
  GROUP BY ALL
)
SELECT runs.*, coalesce(all_rows, 0) AS linhas, coalesce(streamed_rows, 0) AS linhas_streaming, taxa_media
FROM runs LEFT JOIN stored USING (trimestre, ano, uf)
