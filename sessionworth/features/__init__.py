"""Build session, user and history features from an event log and assemble the model input."""
