SELECT * EXCLUDE (fields) FROM ${export_records}
