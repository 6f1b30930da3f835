-- The name of each municipality.
SELECT codigo_municipio, max(nome_municipio) AS nome_municipio FROM newest_ibge_municipios GROUP BY ALL
