-- Every history row with the UTC date of its arrival.
SELECT *, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_date FROM edits
