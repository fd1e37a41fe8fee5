"""Train, save, apply and evaluate small models that impute values left unresolved by rules and external services."""
