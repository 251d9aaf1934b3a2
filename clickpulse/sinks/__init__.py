"""Writers: rolling text files, CSV folders, JDBC tables, key-value upserts and chunked
delivery to caller-supplied writers."""
