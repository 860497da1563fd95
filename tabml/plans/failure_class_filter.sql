-- failure_class_filter: DuckDB SQL stating the exact result; tables are views under their own names.
SELECT * FROM unit_readings WHERE component IN ('label1', 'label3', 'label6')
