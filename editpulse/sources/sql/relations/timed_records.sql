-- The stream records with a plausible event time.
SELECT * FROM decoded_records WHERE timestamp BETWEEN 1 AND 4000000000
