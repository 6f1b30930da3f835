WITH past AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00'),
municipio AS (FROM municipio WHERE data_ingestao_datalake < (FROM past)),
meta_alfabetizacao_municipio AS (FROM meta_alfabetizacao_municipio WHERE data_ingestao_datalake < (FROM past)),
dicionario AS (FROM dicionario WHERE data_ingestao_datalake < (FROM past)),
ibge_uf_map AS (FROM ibge_uf_map WHERE data_ingestao_datalake < (FROM past)),
ibge_municipios AS (FROM ibge_municipios WHERE data_ingestao_datalake < (FROM past))
SELECT ano, uf, id_municipio, nome_municipio, taxa_alfabetizacao, meta_alfabetizacao, deficit_meta,
  baixa_confiabilidade, media_portugues
FROM ({{gold_target_municipal}})
