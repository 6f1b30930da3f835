SELECT tabela, left(id_municipio, 2) AS prefixo, count(*) AS linhas, count(DISTINCT id_municipio) AS municipios
FROM municipality_ids i
WHERE i.uf IS NULL
GROUP BY ALL
