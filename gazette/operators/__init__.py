"""DataFrame-to-DataFrame steps: constraints, numbering, upsert, changes, report, delivery."""
