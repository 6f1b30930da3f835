SELECT *, sum(municipios) OVER (PARTITION BY tabela)::BIGINT AS total,
  row_number() OVER (PARTITION BY tabela ORDER BY municipios DESC, s.uf)::INTEGER AS posicao
FROM (
  SELECT tabela, i.uf, count(DISTINCT id_municipio) AS municipios
  FROM municipality_ids i
  WHERE i.uf IS NOT NULL
  GROUP BY ALL
) s
