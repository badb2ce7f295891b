"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""
