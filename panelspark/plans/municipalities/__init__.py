"""Pre-launch municipality covariates."""
