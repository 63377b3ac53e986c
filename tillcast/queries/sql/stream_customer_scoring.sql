-- All columns but the two predictions.
-- uses: incremental_rfm_merge
SELECT * EXCLUDE (last_date) FROM incremental_rfm_merge
