"""DataFrame operators: versioning, checks, change detection, upsert, counts, timelines, fact joins."""
