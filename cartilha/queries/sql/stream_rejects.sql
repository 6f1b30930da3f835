SELECT id_objeto, motivo, conteudo FROM checked_files WHERE motivo IS NOT NULL
