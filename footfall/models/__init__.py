"""Statistical models of devices and sessions, fitted on the full event log."""
