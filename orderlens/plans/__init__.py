"""The order models and the reports built on them."""
