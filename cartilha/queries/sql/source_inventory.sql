SELECT caminho, coalesce(f.arquivo, tabela || '.csv') AS arquivo,
  CASE WHEN caminho IS NULL THEN 'faltando' WHEN tabela IS NULL THEN 'extra' ELSE 'encontrado' END AS status,
  strlen(conteudo) / 1048576 AS tamanho_mb
FROM (SELECT *, string_split(caminho, '/')[-1] AS arquivo FROM landing_csv) f
FULL JOIN source_columns ON f.arquivo = tabela || '.csv'
