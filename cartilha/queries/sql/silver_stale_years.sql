SELECT tabela, ano, max(data_ingestao_datalake) AS carga_bronze,
  max(data_ingestao_datalake) FILTER (data_ingestao_datalake < TIMESTAMPTZ '2026-05-01 00:00:00+00') AS carga_silver
FROM snapshot_catalog
WHERE ano IS NOT NULL AND tabela <> 'alunos'
GROUP BY ALL
HAVING carga_silver IS DISTINCT FROM carga_bronze
