"""Sales, customer, session and market basket analytics not covered by the scheduled marts."""
