"""Data quality rules, audits and profiles. Each returns its report as a DataFrame."""
