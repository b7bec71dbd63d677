SELECT * FROM report_rows
