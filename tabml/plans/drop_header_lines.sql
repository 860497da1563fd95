-- drop_header_lines: DuckDB SQL stating the exact result; tables are views under their own names.
WITH header AS (SELECT arg_min(value, file_name) AS h FROM job_lines WHERE line_no = 1)
SELECT file_name, line_no, value FROM job_lines, header WHERE value <> h
