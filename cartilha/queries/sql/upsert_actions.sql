SELECT evento_id, data_ingestao_datalake, ano, id_municipio,
  CASE
    WHEN e.uf IS NULL OR rede IS NULL THEN 'rejeitado'
    WHEN known IS NULL
      AND row_number() OVER (PARTITION BY ano, id_municipio, rede ORDER BY data_ingestao_datalake, evento_id) = 1
      THEN 'criado'
    ELSE 'atualizado'
  END AS acao
FROM (SELECT DISTINCT * FROM stream_enrich) e
LEFT JOIN (SELECT DISTINCT ano, id_municipio, rede, true AS known FROM silver_municipal_results)
  USING (ano, id_municipio, rede)
