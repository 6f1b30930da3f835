-- The state of each two-digit prefix.
SELECT CAST(ibge_code AS VARCHAR) AS prefix, max(m.uf) AS uf
FROM newest_ibge_uf_map m
WHERE ibge_code IS NOT NULL AND m.uf IS NOT NULL
GROUP BY ALL
