"""Jobs that incrementally update a persisted result with each load of new rows."""
