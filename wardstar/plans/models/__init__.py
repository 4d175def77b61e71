"""Models trained on warehouse data: per-admission predictions, volume forecasting and patient segmentation."""
