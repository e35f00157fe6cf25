"""Countries domain: REST Countries and World Bank reconciliation, yearly indicators and coverage."""
