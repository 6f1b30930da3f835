SELECT tabela, CASE WHEN tabela <> 'indicador_vs_meta_brasil' THEN g.ano END AS ano, g.uf, count(*) AS linhas
FROM gold_rows g
GROUP BY ALL
