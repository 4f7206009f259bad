"""Topic models, boosted trees, baselines and calibration."""
