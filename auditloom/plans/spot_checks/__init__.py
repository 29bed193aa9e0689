"""Ad hoc queries for investigating a finding without running a full audit."""
