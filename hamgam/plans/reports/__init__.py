"""Read-only reports for operators: backlog, blockers, status, history and audits."""
