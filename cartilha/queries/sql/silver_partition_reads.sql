SELECT t.tabela, y.ano, count(s.ano) > 0 AS existe, count(s.ano) AS linhas,
  coalesce(string_agg(DISTINCT coalesce(s.uf, sigla_uf), ',' ORDER BY coalesce(s.uf, sigla_uf)), '') AS ufs
FROM (VALUES ('municipio'), ('uf')) AS t(tabela)
JOIN (VALUES (2023), (2024), (2025), (2026)) AS y(ano) ON true
LEFT JOIN silver_rows s ON s.tabela = t.tabela AND s.ano = y.ano
GROUP BY t.tabela, y.ano
