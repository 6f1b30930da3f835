SELECT m.*
FROM newest_municipio m ANTI JOIN state_of_prefix s ON s.prefix = left(m.id_municipio, 2)
