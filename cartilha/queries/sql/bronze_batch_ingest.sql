SELECT tabela, CASE WHEN list_contains(colunas, 'ano') THEN whole['ano'] END AS ano,
  CASE WHEN list_contains(colunas, 'ano') AND whole['ano'] IS NULL THEN 'sem_ano' ELSE 'gravado' END AS status,
  count(*) AS total
FROM csv_records JOIN source_columns USING (tabela)
GROUP BY ALL
UNION ALL
SELECT arquivo[:-5], NULL, CASE status WHEN 'faltando' THEN 'ausente' ELSE 'falha' END, count(caminho)
FROM source_inventory ANTI JOIN csv_headers USING (caminho)
WHERE status <> 'extra'
GROUP BY arquivo, status
