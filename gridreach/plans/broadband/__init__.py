"""Per-postcode datasets and reports on fixed broadband and its subsidy."""
