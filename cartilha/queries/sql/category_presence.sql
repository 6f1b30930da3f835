SELECT tabela, rede, count(found) AS linhas, count(found) > 0 AS presente
FROM (
  SELECT tabela, rede, true AS found FROM newest_sources WHERE rede IS NOT NULL
  UNION ALL
  SELECT tabela, unnest(CASE WHEN tabela LIKE 'meta%' THEN ['Privada'] ELSE ['1', '4'] END), NULL
  FROM source_columns
  WHERE list_contains(colunas, 'rede')
)
GROUP BY ALL
