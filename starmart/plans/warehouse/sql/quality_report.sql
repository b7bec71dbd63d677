SELECT * FROM quality_checks ORDER BY position
