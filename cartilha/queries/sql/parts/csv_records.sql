-- One row per record, with its values by column name as text, as whole numbers and as decimals.
SELECT caminho, tabela, line_number,
  map(list(coluna), list(txt)) AS txt, map(list(coluna), list(whole)) AS whole, map(list(coluna), list(num)) AS num
FROM csv_cells
GROUP BY caminho, tabela, line_number
