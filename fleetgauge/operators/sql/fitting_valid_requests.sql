-- uses: requests
SELECT * FROM requests WHERE valid AND fits
