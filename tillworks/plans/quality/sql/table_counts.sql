-- with: stored_counts
SELECT *, if(row_count > 0, 'OK', 'EMPTY') AS status FROM stored_counts
