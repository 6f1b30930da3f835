SELECT tabela, ano, count(*) AS linhas, greatest(count(DISTINCT s.uf), 1) AS particoes,
  avg(taxa_alfabetizacao) AS taxa_media
FROM silver_rows s
GROUP BY ALL
