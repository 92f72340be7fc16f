WITH @text@
SELECT source_file, source_row, loan_id, reason FROM text_rejected
