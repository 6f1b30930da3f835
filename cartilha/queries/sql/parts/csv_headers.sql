-- The header of each file that has one and no record wider than it.
SELECT caminho, tabela, arg_min(fields, line_number) AS header
FROM csv_lines
GROUP BY ALL
HAVING max(len(fields)) = len(header)
