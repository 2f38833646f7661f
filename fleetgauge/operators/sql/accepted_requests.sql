-- uses: admissions
SELECT * FROM admissions WHERE outcome = 'accepted'
