"""Sources and sinks: parquet tables, delimited applicant files, SQL dumps, JDBC."""
