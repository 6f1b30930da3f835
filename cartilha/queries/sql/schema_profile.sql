-- The example is the smallest value in the lines that stand for all lines of their shape.
WITH representatives AS (
  SELECT caminho, line_number, true AS represents
  FROM csv_lines JOIN csv_headers USING (caminho, tabela)
  WHERE line_number > 1
  QUALIFY line = min(line) OVER (PARTITION BY tabela, header_line, regexp_replace(line, '[0-9]+', '0', 'g'))
)
SELECT tabela, coluna, count(DISTINCT caminho) AS arquivos, count(txt) AS preenchidos,
  CASE
    WHEN count(txt) = 0 THEN 'vazio'
    WHEN bool_and(regexp_full_match(txt, '-?[0-9]+')) THEN 'inteiro'
    WHEN bool_and(regexp_full_match(txt, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
    ELSE 'texto'
  END AS tipo,
  coalesce(min(txt) FILTER (represents), 'N/A') AS exemplo
FROM (SELECT caminho, tabela, unnest(list_distinct(header)) AS coluna FROM csv_headers)
LEFT JOIN csv_cells USING (caminho, tabela, coluna)
LEFT JOIN representatives USING (caminho, line_number)
GROUP BY tabela, coluna
