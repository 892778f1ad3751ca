SELECT * EXCLUDE (piece, readable) FROM raw_pieces WHERE readable
