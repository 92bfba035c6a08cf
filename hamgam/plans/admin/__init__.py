"""Admin tasks that operators perform between runs: mappings, deal triggers, retries, exports and maintenance."""
