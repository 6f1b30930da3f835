SELECT tabela, length(id_municipio)::INTEGER AS comprimento, count(*) AS linhas, comprimento = 7 AS valido
FROM municipality_ids
GROUP BY tabela, comprimento
