"""Rules and reusable column expressions."""
