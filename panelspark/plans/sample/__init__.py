"""Study sample selection: treated municipalities and comparable, non-neighbouring controls."""
