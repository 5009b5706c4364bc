"""Statistical models that are fitted to the catalogue and applied to later events."""
