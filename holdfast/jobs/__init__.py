"""End-to-end jobs. Each writes its tables to a `Store` and can resume an interrupted run."""
