-- uses: repeats
SELECT * FROM repeats WHERE run_position < 10
