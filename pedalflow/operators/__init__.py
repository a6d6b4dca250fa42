"""DataFrame -> DataFrame steps: cleaning, roll-up, weather, conforming,
analytics, audits and reconciliation."""
