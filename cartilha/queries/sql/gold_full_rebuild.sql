SELECT tabela, ano, count(*) AS linhas, greatest(count(DISTINCT g.uf), 1) AS particoes, avg(valor) AS valor_medio
FROM gold_rows g
GROUP BY ALL
