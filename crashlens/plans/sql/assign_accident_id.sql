SELECT feed_file, row_no, party_seq, CAST(accident_id AS BIGINT) AS accident_id FROM numbered_feed
