"""The jobs: derived tables, reports and audits built from the landing tables."""
