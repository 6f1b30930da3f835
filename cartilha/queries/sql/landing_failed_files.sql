SELECT arquivo[:-5] AS tabela, caminho,
  CASE
    WHEN caminho IN (SELECT caminho FROM csv_lines) THEN 'a record has more fields than the header'
    ELSE 'file has no header'
  END AS erro
FROM source_inventory ANTI JOIN csv_headers USING (caminho)
WHERE status = 'encontrado'
