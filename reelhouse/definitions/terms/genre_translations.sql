-- Portuguese genre labels and their English names.
SELECT * FROM (
    VALUES ('Ação', 'Action'), ('Aventura', 'Adventure'), ('Animação', 'Animation'),
           ('Comédia', 'Comedy'), ('Documentário', 'Documentary'), ('Família', 'Family'),
           ('Fantasia', 'Fantasy'), ('História', 'History'), ('Terror', 'Horror'),
           ('Música', 'Music'), ('Mistério', 'Mystery'), ('Ficção científica', 'Science Fiction'),
           ('Cinema TV', 'TV Movie'), ('Guerra', 'War'), ('Faroeste', 'Western')
) translations (label, english)
