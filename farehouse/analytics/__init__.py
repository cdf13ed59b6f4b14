"""Business reports. Each takes cleaned tables, stored or derived, and returns a DataFrame."""
