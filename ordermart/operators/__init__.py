"""DataFrame operators: cleaning, reports, cohorts, forecasts and distributions."""
