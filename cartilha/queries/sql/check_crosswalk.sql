SELECT 'linhas' AS metrica, count(*) AS valor FROM newest_ibge_municipios
UNION ALL SELECT 'codigos_duplicados', count(*) - (SELECT count(*) FROM name_of_id) FROM newest_ibge_municipios
UNION ALL SELECT 'codigos_sem_uso', count(DISTINCT codigo_municipio)
FROM newest_ibge_municipios ANTI JOIN newest_municipio ON codigo_municipio = id_municipio
UNION ALL SELECT 'ids_sem_nome', count(DISTINCT id_municipio)
FROM newest_municipio ANTI JOIN newest_ibge_municipios ON codigo_municipio = id_municipio
UNION ALL SELECT 'comprimento_' || length(codigo_municipio), count(*)
FROM newest_ibge_municipios WHERE codigo_municipio IS NOT NULL GROUP BY ALL
