-- The three target tables, each row compared with its own year's target.
SELECT *,
  CASE ano
    WHEN 2024 THEN meta_alfabetizacao_2024 WHEN 2025 THEN meta_alfabetizacao_2025
    WHEN 2026 THEN meta_alfabetizacao_2026 WHEN 2027 THEN meta_alfabetizacao_2027
    WHEN 2028 THEN meta_alfabetizacao_2028 WHEN 2029 THEN meta_alfabetizacao_2029
    WHEN 2030 THEN meta_alfabetizacao_2030
  END AS meta_alfabetizacao,
  taxa_alfabetizacao - meta_alfabetizacao AS deficit_meta,
  taxa_alfabetizacao IS NOT NULL AS possui_resultado,
  meta_alfabetizacao IS NOT NULL AS possui_meta,
  coalesce(percentual_participacao < 85, false) AS baixa_confiabilidade
FROM (
  SELECT 'municipal' AS grain, * FROM newest_meta_alfabetizacao_municipio
  UNION ALL BY NAME SELECT 'state' AS grain, * FROM newest_meta_alfabetizacao_uf
  UNION ALL BY NAME SELECT 'national' AS grain, * FROM newest_meta_alfabetizacao_brasil
)
