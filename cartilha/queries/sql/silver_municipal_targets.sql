SELECT * EXCLUDE (data_ingestao_datalake), 'batch' AS origem_ultimo_valor, data_ingestao_datalake
FROM newest_meta_alfabetizacao_municipio
