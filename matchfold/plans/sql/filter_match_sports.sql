SELECT * FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
