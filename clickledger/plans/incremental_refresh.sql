-- Any sequence of refreshes equals one run over the same rows.
SELECT * FROM etl_end_to_end
