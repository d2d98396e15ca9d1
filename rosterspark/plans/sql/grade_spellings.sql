-- The spellings that have a code other than UG.
SELECT * FROM (VALUES
    ('INFANT/TODDLER', 'IT'), ('PRESCHOOL', 'PR'), ('PRE-K', 'PK'), ('PREKINDERGARTEN', 'PK'),
    ('TK', 'TK'), ('TRANSITIONAL KINDERGARTEN', 'TK'),
    ('KINDERGARTEN', 'KG'), ('K', 'KG'), ('EL', 'KG'), ('KF', 'KG'),
    ('POSTSECONDARY', 'PS'), ('OTHER', 'Other')
) AS words (spelling, code)
UNION SELECT n::VARCHAR, lpad(n::VARCHAR, 2, '0') FROM range(1, 14) AS numbers (n)
UNION SELECT '0' || n, '0' || n FROM range(1, 10) AS numbers (n)
