SELECT caminho, tabela,
  coalesce(array_to_string(list_sort([c FOR c IN colunas IF NOT list_contains(fields, c)]), ','), '') AS faltando,
  coalesce(array_to_string(list_sort(list_distinct([f FOR f IN fields IF NOT list_contains(colunas, f)])), ','), '')
    AS extras,
  places <> list_sort(places) AS reordenado
FROM (
  SELECT *, [list_position(fields, c) FOR c IN colunas IF list_contains(fields, c)] AS places
  FROM csv_lines JOIN source_columns USING (tabela)
  WHERE line_number = 1 AND fields <> colunas
)
