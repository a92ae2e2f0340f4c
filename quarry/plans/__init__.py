"""The registry refresh and the reports built on it."""
