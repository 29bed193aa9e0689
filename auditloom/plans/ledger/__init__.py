"""Trial balance jobs: schema validation, sign rules, CSV exports and publishing."""
