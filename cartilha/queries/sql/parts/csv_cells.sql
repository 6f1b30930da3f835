-- One row per record and header name, null where the record has no value.
SELECT caminho, tabela, line_number, coluna,
  nullif(nullif(nullif(fields[list_position(header, coluna)], ''), 'NA'), 'NaN') AS txt,
  CASE WHEN regexp_full_match(txt, '-?[0-9]+(\.0*)?') THEN TRY_CAST(txt AS INTEGER) END AS whole,
  CASE WHEN regexp_full_match(txt, '-?[0-9]+(\.[0-9]*)?') THEN CAST(txt AS DOUBLE) END AS num
FROM csv_lines JOIN csv_headers USING (caminho, tabela), unnest(list_distinct(header)) AS h(coluna)
WHERE line_number > 1
