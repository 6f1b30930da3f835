-- The non-empty lines of the allow-listed files, as text and as lists of fields; line 1 is the header.
SELECT caminho, tabela, row_number() OVER in_file AS line_number, line, first_value(line) OVER in_file AS header_line,
  [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
   FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
  SELECT caminho, tabela, rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) AS ordinal
  FROM (SELECT caminho, string_split(ltrim(conteudo, chr(65279)), chr(10)) AS lines FROM landing_csv)
  JOIN source_columns ON string_split(caminho, '/')[-1] = tabela || '.csv'
)
WHERE line <> ''
WINDOW in_file AS (PARTITION BY caminho ORDER BY ordinal)
