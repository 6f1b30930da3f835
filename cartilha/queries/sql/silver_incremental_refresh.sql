WITH loads AS (
  SELECT * FROM snapshot_catalog WHERE tabela <> 'municipio'
  UNION ALL BY NAME
  SELECT 'municipio' AS tabela, ano, data_ingestao_datalake, count(prefix) AS linhas
  FROM municipio LEFT JOIN state_of_prefix ON prefix = left(id_municipio, 2)
  GROUP BY ALL
), years AS (
  SELECT tabela, ano, max(data_ingestao_datalake) >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AS reconstruido,
    arg_max(linhas, data_ingestao_datalake) FILTER (data_ingestao_datalake < TIMESTAMPTZ '2026-05-01 00:00:00+00')
      AS earlier_rows
  FROM loads
  GROUP BY ALL
)
SELECT tabela, ano, reconstruido, coalesce(earlier_rows, 0) AS linhas_antes, linhas, particoes, taxa_media
FROM silver_full_rebuild JOIN years USING (tabela, ano)
