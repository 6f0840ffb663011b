"""Read event logs and write results and intermediate tables to shared storage."""
