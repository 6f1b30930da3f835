SELECT * FROM newest_alunos
