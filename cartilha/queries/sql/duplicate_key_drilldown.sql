SELECT tabela, coalesce(id_municipio, sigla_uf) AS entidade, ano, rede_codigo, count(*) AS linhas,
  count(DISTINCT taxa_alfabetizacao) AS taxas_distintas
FROM silver_rows
GROUP BY ALL
HAVING count(*) > 1
