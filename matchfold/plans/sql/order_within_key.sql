SELECT * FROM match_versions
