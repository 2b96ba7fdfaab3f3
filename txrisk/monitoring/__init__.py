"""Production model monitoring: decision outcomes, drift, fairness and the manual review queue."""
