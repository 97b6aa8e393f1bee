"""Build features, fit models and evaluate them."""
