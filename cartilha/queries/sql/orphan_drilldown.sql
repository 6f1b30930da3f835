SELECT sigla_uf, ano, rede
FROM newest_uf
WHERE sigla_uf IN (
  SELECT sigla_uf FROM newest_meta_alfabetizacao_uf EXCEPT SELECT sigla_uf FROM newest_uf WHERE rede = 5)
