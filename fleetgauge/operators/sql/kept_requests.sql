-- The requests of `passing` that are no duplicate sends.
-- uses: arrivals=request_arrivals, verdicts
SELECT p.* FROM passing p JOIN verdicts USING (position) WHERE verdict = 'kept'
